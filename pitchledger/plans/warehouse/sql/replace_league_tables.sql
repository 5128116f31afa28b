-- uses: staged_standings
WITH sightings AS (
    SELECT *, 'archive' AS source, snapshot_at AS as_of FROM standing_rows
    UNION ALL BY NAME
    SELECT *, 'raw' AS source, landed_at AS as_of FROM staged_standings
)
SELECT DISTINCT ON (league_id, season, team_id)
    league_id, season, team_id, team_name, rank, points, played, goals_diff, source, as_of
FROM sightings
WHERE league_id IS NOT NULL AND season IS NOT NULL AND team_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY league_id, season ORDER BY as_of DESC, source, load_id DESC) = 1
ORDER BY row_id DESC, position
