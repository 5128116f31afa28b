-- uses: mart_team_performance
SELECT rank() OVER (ORDER BY rank NULLS LAST) AS position, rank, team_name AS team, played, points,
    goals_diff AS goal_difference, points_per_game, form
FROM mart_team_performance
