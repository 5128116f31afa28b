-- uses: raw_documents, documents_after_loading
WITH old AS (
    WITH documents AS (SELECT * FROM raw_documents) SELECT * FROM (${relation_sizes})
), new AS (
    WITH documents AS (SELECT * FROM documents_after_loading) SELECT * FROM (${relation_sizes})
)
SELECT * REPLACE (coalesce(total, 0)::BIGINT AS total)
FROM (
    SELECT 'built' AS stage, * FROM old
    UNION ALL SELECT 'loaded', * FROM old WHERE relation LIKE 'mart%'
    UNION ALL SELECT 'loaded', * FROM new WHERE relation NOT LIKE 'mart%'
    UNION ALL SELECT unnest(['rebuilt', 'repeated']), * FROM new
)
