-- Fragment: the prediction mart over "staged_standings" and "staged_fixtures".
WITH lines AS (
    SELECT team_id, first(s ORDER BY updated_at DESC NULLS FIRST, points DESC NULLS FIRST,
        goals_diff DESC NULLS FIRST, landed_at DESC, load_id DESC, position) AS line
    FROM staged_standings s GROUP BY team_id
), pairs AS (
    SELECT DISTINCT fixture_id, fixture_date, competition_name,
        home_team_id, home_team_name, away_team_id, away_team_name,
        (SELECT line FROM lines WHERE team_id = home_team_id) AS home,
        (SELECT line FROM lines WHERE team_id = away_team_id) AS away
    FROM staged_fixtures WHERE status_short IN ('NS', 'TBD', 'PST', 'CANC')
)
SELECT * EXCLUDE (home, away, home_bias),
    coalesce(home.points, 0) AS home_points, coalesce(away.points, 0) AS away_points,
    coalesce(home.form, '') AS home_form, coalesce(away.form, '') AS away_form
FROM (${scored_pairs})
