-- uses: stg_standings, stg_fixtures, mart_team_performance, mart_match_prediction
SELECT 'stg_standings' AS model, 'staging' AS layer, 'view' AS materialized,
    count(*) AS row_count, 24::BIGINT AS column_count FROM stg_standings
UNION ALL SELECT 'stg_fixtures', 'staging', 'view', count(*), 14 FROM stg_fixtures
UNION ALL SELECT 'mart_team_performance', 'marts', 'table', count(*), 24 FROM mart_team_performance
UNION ALL SELECT 'mart_match_prediction', 'marts', 'table', count(*), 22 FROM mart_match_prediction
