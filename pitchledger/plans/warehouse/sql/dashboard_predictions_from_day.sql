-- uses: mart_match_prediction
SELECT rank() OVER (ORDER BY fixture_date) AS position, fixture_date,
    home_team_name AS home_team, away_team_name AS away_team,
    home_win_index AS home_win_pct, draw_index AS draw_pct, away_win_index AS away_win_pct
FROM mart_match_prediction
WHERE fixture_date >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
