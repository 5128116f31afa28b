-- uses: team_games, newest_fixtures
WITH teams AS (
    SELECT league_id, season, team_id, sum(points)::BIGINT AS points,
        sum(pending)::BIGINT AS remaining, sum(points + 3 * pending)::BIGINT AS max_points
    FROM (
        SELECT league_id, season, team_id, points, 0 AS pending FROM team_games
        UNION ALL
        SELECT league_id, season, unnest([home_team_id, away_team_id]), 0, 1 FROM newest_fixtures
        WHERE status_short IN ('NS', 'TBD', 'PST') AND league_id IS NOT NULL
            AND season IS NOT NULL AND home_team_id <> away_team_id
    )
    GROUP BY league_id, season, team_id
)
SELECT *, CASE WHEN max(points) OVER rivals > max_points THEN 'out'
    WHEN points > max(max_points) OVER rivals THEN 'sure' ELSE 'open' END AS state
FROM teams
WINDOW rivals AS (PARTITION BY league_id, season
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
