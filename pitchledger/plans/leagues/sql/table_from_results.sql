-- uses: team_games
SELECT *, rank() OVER (PARTITION BY league_id, season
    ORDER BY points DESC, goals_diff DESC, goals_for DESC) AS rank
FROM (
    SELECT league_id, season, team_id, count(*) AS played, count(*) FILTER (points = 3) AS wins,
        count(*) FILTER (points = 1) AS draws, count(*) FILTER (points = 0) AS losses,
        sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
        (sum(goals_for) - sum(goals_against))::BIGINT AS goals_diff, sum(points)::BIGINT AS points,
        coalesce(sum(points) FILTER (venue = 'home'), 0)::BIGINT AS home_points,
        coalesce(sum(points) FILTER (venue = 'away'), 0)::BIGINT AS away_points
    FROM team_games GROUP BY league_id, season, team_id
)
