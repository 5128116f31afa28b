-- The archived standings that name their league, season and team.
SELECT * FROM standing_rows
WHERE league_id IS NOT NULL AND season IS NOT NULL AND team_id IS NOT NULL
