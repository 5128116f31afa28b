-- uses: staged_fixtures, latest_lines
WITH pairs AS (
    SELECT *, (SELECT line FROM latest_lines WHERE team_id = home_team_id) AS home,
        (SELECT line FROM latest_lines WHERE team_id = away_team_id) AS away
    FROM (SELECT DISTINCT ON (fixture_id) * FROM staged_fixtures WHERE fixture_id IS NOT NULL
          ORDER BY landed_at DESC, load_id DESC, position)
    WHERE status_short IN ('NS', 'TBD', 'PST')
)
SELECT fixture_id, fixture_date, home_team_id, away_team_id,
    home_win_index, draw_index, away_win_index, suggested_pick
FROM (${scored_pairs})
