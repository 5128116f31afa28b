-- Two documents are the same JSON value if they have the same set of paths, types and leaves.
-- uses: raw_documents
WITH contents AS (
    SELECT load_id, league_id, season, landed_at,
        list_sort(list(concat_ws(' ', node.fullkey, node.type, node.atom))) AS content
    FROM (SELECT * FROM raw_documents
          WHERE dataset = 'standings' AND league_id IS NOT NULL AND season IS NOT NULL),
        json_tree(doc) AS node
    GROUP BY ALL
), compared AS (
    SELECT * EXCLUDE (content), content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY league_id, season ORDER BY landed_at, load_id) AS is_new
    FROM contents
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (
        PARTITION BY league_id, season ORDER BY landed_at, load_id) AS version
    FROM compared
)
SELECT first(load_id ORDER BY landed_at, load_id) AS load_id, league_id, season,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(*) AS copies
FROM numbered GROUP BY league_id, season, version
