-- uses: raw_documents
SELECT dataset, load_id, verdict,
    (CASE WHEN verdict = 'unreadable' THEN NULL
        WHEN verdict = 'accepted' THEN 0
        WHEN json_type(doc, '$.errors') = 'ARRAY' THEN json_array_length(doc, '$.errors')
        WHEN json_type(doc, '$.errors') = 'OBJECT' THEN len(json_keys(doc, '$.errors'))
        ELSE 1 END)::BIGINT AS error_count
FROM raw_documents
