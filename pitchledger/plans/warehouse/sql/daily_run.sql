-- uses: documents_after_loading
WITH documents AS (
    SELECT * FROM documents_after_loading
), staged_standings AS (
    ${flattened_standings}
), staged_fixtures AS (
    ${flattened_fixtures}
)
SELECT fixture_id, fixture_date, home_team_id, away_team_id, home_points, away_points,
    home_win_index, draw_index, away_win_index, suggested_pick
FROM (${predicted_fixtures})
