-- The documents of all three raw sources, parsed and judged.
WITH texts AS (
    SELECT 'standings' AS dataset, * FROM raw_standings
    UNION ALL SELECT 'fixtures', * FROM raw_fixtures
    UNION ALL SELECT 'leagues', * FROM raw_leagues
)
SELECT *, doc->>'$.parameters.league' AS league_id, doc->>'$.parameters.season' AS season
FROM (${judged_texts})
