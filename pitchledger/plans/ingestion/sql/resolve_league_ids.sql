-- uses: raw_documents, listed_leagues
WITH lists AS (
    SELECT load_id, doc->>'$.parameters.country' AS country, season
    FROM raw_documents WHERE dataset = 'leagues' AND verdict = 'accepted'
    QUALIFY row_number() OVER (
        PARTITION BY country, season ORDER BY landed_at DESC, load_id DESC) = 1
)
SELECT t.target_id,
    CASE WHEN e.league_id IS NOT NULL THEN 'resolved'
        WHEN l.load_id IS NOT NULL THEN 'not_found' ELSE 'no_list' END AS outcome,
    e.league_id, l.load_id AS list_load_id
FROM ingest_targets t
LEFT JOIN lists l ON l.country = t.country AND l.season = t.season::VARCHAR
LEFT JOIN listed_leagues e ON e.load_id = l.load_id AND lower(e.league_name) = lower(t.league_name)
QUALIFY row_number() OVER (PARTITION BY t.target_id ORDER BY e.place) = 1
