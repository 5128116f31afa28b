-- uses: staged_fixtures
WITH fresh AS (SELECT * FROM staged_fixtures WHERE season = '2023' AND league_id IS NOT NULL)
SELECT league_id, season, count(*) AS row_count, count(DISTINCT fixture_id) AS fixture_count,
    true AS backfilled
FROM fresh GROUP BY league_id, season
UNION ALL
SELECT league_id, season, count(DISTINCT row_id), count(DISTINCT fixture_id), false
FROM fixture_rows ANTI JOIN fresh USING (league_id, season) GROUP BY league_id, season
