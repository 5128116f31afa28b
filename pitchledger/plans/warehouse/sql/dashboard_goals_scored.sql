-- uses: mart_team_performance
SELECT rank() OVER (ORDER BY goals_for DESC NULLS LAST) AS position, team_name, goals_for
FROM mart_team_performance
