-- uses: raw_documents
SELECT dataset, load_id, doc IS NOT NULL AS readable, doc->>'$.get' AS endpoint, league_id, season,
    try_cast(regexp_extract(doc->>'$.results', '^-?\d+$') AS BIGINT) AS results,
    try_cast(regexp_extract(doc->>'$.paging.current', '^-?\d+$') AS BIGINT) AS page,
    try_cast(regexp_extract(doc->>'$.paging.total', '^-?\d+$') AS BIGINT) AS page_total,
    CASE WHEN json_type(doc, '$.response') = 'ARRAY'
        THEN json_array_length(doc, '$.response')::BIGINT END AS response_count
FROM raw_documents
