-- uses: latest_lines
WITH pairs AS (
    SELECT *, (SELECT line FROM latest_lines WHERE team_id = home_team_id) AS home,
        (SELECT line FROM latest_lines WHERE team_id = away_team_id) AS away
    FROM (SELECT DISTINCT fixture_id, fixture_date, home_team_id, away_team_id FROM fixture_rows
          WHERE status_short IN ('NS', 'TBD', 'PST', 'CANC'))
)
SELECT fixture_id, fixture_date, home_team_id, away_team_id,
    home_points_per_game, away_points_per_game, home_goal_diff_per_game, away_goal_diff_per_game,
    home_home_win_rate, away_away_win_rate, home_bias,
    (100 - home_bias)::DECIMAL(18, 6) AS away_bias
FROM (${scored_pairs})
