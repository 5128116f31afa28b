-- uses: raw_documents
WITH RECURSIVE nodes(dataset, load_id, landed_at, path, node) AS (
    SELECT dataset, load_id, landed_at, '', doc
    FROM raw_documents WHERE dataset <> 'leagues' AND doc IS NOT NULL
    UNION ALL
    SELECT dataset, load_id, landed_at,
        path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(if(json_type(node) = 'OBJECT',
            json_extract(node, '$.*'), json_extract(node, '$[*]')))
    FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT dataset, substr(path, 2) AS path,
    CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node)) END AS json_type,
    count(*) AS value_count, count(DISTINCT load_id) AS document_count,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM nodes WHERE nodes.path <> ''
GROUP BY 1, 2, 3
