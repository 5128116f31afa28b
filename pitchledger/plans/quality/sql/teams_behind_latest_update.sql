-- uses: identified_standings
SELECT league_id, season, team_id, league_update, max(updated_at) AS team_update
FROM (SELECT *, max(updated_at) OVER (PARTITION BY league_id, season) AS league_update
      FROM identified_standings)
WHERE league_update IS NOT NULL
GROUP BY league_id, season, team_id, league_update
HAVING count(*) FILTER (updated_at = league_update) = 0
