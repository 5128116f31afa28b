-- uses: current_standings, team_games
SELECT s.league_id, s.season, s.team_id,
    s.played AS reported_played, count(g.fixture_id) AS counted_played,
    s.points AS reported_points, coalesce(sum(g.points), 0)::BIGINT AS counted_points,
    CASE WHEN reported_played IS NULL OR reported_points IS NULL THEN 'unknown'
        WHEN reported_played <> counted_played THEN 'games_differ'
        WHEN reported_points <> counted_points THEN 'points_differ' ELSE 'agrees' END AS verdict
FROM current_standings s
LEFT JOIN team_games g ON g.league_id = s.league_id AND g.season = s.season
    AND g.team_id = s.team_id AND g.fixture_date < s.snapshot_at
GROUP BY s.league_id, s.season, s.team_id, s.played, s.points
