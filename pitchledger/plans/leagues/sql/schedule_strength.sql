-- uses: current_standings, newest_fixtures
WITH games AS (
    SELECT league_id, season, unnest([home_team_id, away_team_id]) AS team_id,
        unnest([away_team_id, home_team_id]) AS opponent_id,
        status_short IN ('FT', 'AET', 'PEN') AS past, status_short IN ('NS', 'TBD', 'PST') AS ahead
    FROM newest_fixtures WHERE home_team_id <> away_team_id
), opponents AS (
    SELECT league_id, season, team_id AS opponent_id, points / played AS strength
    FROM current_standings WHERE played > 0
)
SELECT league_id, season, team_id, count(*) FILTER (past) AS past_games,
    count(*) FILTER (ahead) AS ahead_games, avg(strength) FILTER (past) AS past_strength,
    avg(strength) FILTER (ahead) AS ahead_strength
FROM current_standings
LEFT JOIN games USING (league_id, season, team_id)
LEFT JOIN opponents USING (league_id, season, opponent_id)
GROUP BY league_id, season, team_id
