-- uses: stg_standings, stg_fixtures, mart_team_performance, mart_match_prediction
WITH null_counts AS (
    SELECT 'stg_standings' AS model, count(*) - count(team_id) AS team_id FROM stg_standings
    UNION ALL BY NAME
    SELECT 'stg_fixtures' AS model, count(*) - count(fixture_id) AS fixture_id FROM stg_fixtures
    UNION ALL BY NAME
    SELECT 'mart_team_performance' AS model, count(*) - count(COLUMNS(['team_id', 'team_name']))
    FROM mart_team_performance
    UNION ALL BY NAME
    SELECT 'mart_match_prediction' AS model, count(*) - count(COLUMNS([
        'fixture_id', 'home_team_id', 'away_team_id',
        'home_win_index', 'draw_index', 'away_win_index', 'suggested_pick']))
    FROM mart_match_prediction
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT model, column_name, 'not_null' AS test, failures
    FROM null_counts UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    UNION ALL
    SELECT 'mart_match_prediction', 'fixture_id', 'unique', count(fixture_id)
    FROM (SELECT fixture_id FROM mart_match_prediction GROUP BY fixture_id HAVING count(*) > 1)
)
