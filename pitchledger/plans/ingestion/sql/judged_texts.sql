-- Fragment: the rows of "texts" with raw_data parsed as doc, and the verdict on it.
SELECT *,
    CASE WHEN doc IS NULL THEN 'unreadable'
        WHEN coalesce((doc->'$.errors')::VARCHAR, 'null')
            IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 'accepted'
        ELSE 'api_error' END AS verdict
FROM (
    SELECT *,
        CASE WHEN json_type(try_cast(raw_data AS JSON)) = 'OBJECT' THEN raw_data::JSON END AS doc
    FROM texts
)
