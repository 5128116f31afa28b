-- uses: mart_team_performance
SELECT rank() OVER (ORDER BY points_per_game DESC NULLS LAST) AS position, team_name,
    points_per_game
FROM mart_team_performance
