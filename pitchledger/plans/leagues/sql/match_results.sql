-- uses: newest_fixtures
SELECT fixture_id, league_id, season, fixture_date, status_short, home_team_id, away_team_id,
    fulltime_home_goals, fulltime_away_goals, ['AWAY', 'DRAW', 'HOME'][verdict] AS outcome,
    [0, 1, 3][verdict]::BIGINT AS home_points, [3, 1, 0][verdict]::BIGINT AS away_points
FROM (SELECT *, sign(fulltime_home_goals - fulltime_away_goals) + 2 AS verdict FROM newest_fixtures)
WHERE status_short IN ('FT', 'AET', 'PEN') AND league_id IS NOT NULL AND season IS NOT NULL
    AND fixture_date IS NOT NULL AND home_team_id <> away_team_id
    AND fulltime_home_goals >= 0 AND fulltime_away_goals >= 0
