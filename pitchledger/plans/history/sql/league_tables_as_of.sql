-- uses: identified_standings
SELECT DISTINCT ON (league_id, season, team_id)
    league_id, season, team_id, team_name, rank, points, played, goals_diff, snapshot_at
FROM identified_standings
WHERE greatest(snapshot_at, loaded_at) <= TIMESTAMPTZ '2023-09-01 00:00:00+00'
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY league_id, season)
ORDER BY row_id DESC
