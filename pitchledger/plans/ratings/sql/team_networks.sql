-- uses: team_games
WITH RECURSIVE links AS (SELECT DISTINCT team_id, opponent_id FROM team_games),
reach(team_id, origin) AS (
    SELECT team_id, team_id FROM links GROUP BY team_id HAVING team_id < min(opponent_id)
    UNION
    SELECT opponent_id, origin FROM reach JOIN links USING (team_id)
)
SELECT team_id, min(origin) AS network_id, count(*) OVER (PARTITION BY network_id) AS network_size
FROM reach GROUP BY team_id
