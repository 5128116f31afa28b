SELECT fixture_id,
    count(DISTINCT (fixture_date, competition_name, home_team_id, home_team_name,
        away_team_id, away_team_name)) AS versions,
    count(DISTINCT [fixture_date]) > 1 AS date_differs,
    count(DISTINCT [home_team_id, away_team_id]) > 1 AS teams_differ,
    count(DISTINCT [home_team_name, away_team_name, competition_name]) > 1 AS names_differ
FROM fixture_rows
WHERE fixture_id IS NOT NULL AND status_short IN ('NS', 'TBD', 'PST', 'CANC')
GROUP BY fixture_id HAVING versions > 1
