-- uses: team_games
WITH games AS (SELECT *, timezone('UTC', fixture_date)::DATE AS day FROM team_games),
matchdays AS (SELECT DISTINCT league_id, season, day AS matchday FROM games)
SELECT *, rank() OVER (PARTITION BY league_id, season, matchday
    ORDER BY points DESC, goals_diff DESC, goals_for DESC) AS rank
FROM (
    SELECT league_id, season, matchday, team_id, count(*) FILTER (day <= matchday) AS played,
        sum(if(day <= matchday, points, 0))::BIGINT AS points,
        sum(if(day <= matchday, goals_for, 0))::BIGINT AS goals_for,
        sum(if(day <= matchday, goals_for - goals_against, 0))::BIGINT AS goals_diff
    FROM games JOIN matchdays USING (league_id, season)
    GROUP BY league_id, season, matchday, team_id
)
