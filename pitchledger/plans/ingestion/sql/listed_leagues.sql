-- The elements with an integer id of all accepted league lists.
-- uses: raw_documents
SELECT load_id, landed_at, country, season, place, e->>'$.league.name' AS league_name,
    try_cast(regexp_extract(e->>'$.league.id', '^-?\d+$') AS BIGINT) AS league_id
FROM (
    SELECT load_id, landed_at, doc->>'$.parameters.country' AS country, season,
        unnest(doc->'$.response[*]') AS e, generate_subscripts(doc->'$.response[*]', 1) AS place
    FROM raw_documents WHERE dataset = 'leagues' AND verdict = 'accepted'
)
WHERE league_id IS NOT NULL
