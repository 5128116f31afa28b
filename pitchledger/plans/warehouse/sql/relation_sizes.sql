-- Fragment: the size and control total of the raw tables in "documents" and of their models.
WITH staged_standings AS (
    ${flattened_standings}
), staged_fixtures AS (
    ${flattened_fixtures}
)
SELECT 'raw_standings' AS relation, count(*) AS row_count, 0 AS total
FROM documents WHERE dataset = 'standings'
UNION ALL SELECT 'raw_fixtures', count(*), 0 FROM documents WHERE dataset = 'fixtures'
UNION ALL SELECT 'stg_standings', count(*), sum(points) FROM staged_standings
UNION ALL SELECT 'stg_fixtures', count(*), sum(home_goals) FROM staged_fixtures
UNION ALL SELECT 'mart_team_performance', count(*), sum(points) FROM (${featured_table})
UNION ALL SELECT 'mart_match_prediction', count(*), sum(home_win_index) FROM (${predicted_fixtures})
