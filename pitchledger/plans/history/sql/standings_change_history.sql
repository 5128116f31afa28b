-- uses: polled_standings
SELECT league_id, season, team_id, snapshot_at AS valid_from,
    lead(snapshot_at) OVER (PARTITION BY league_id, season, team_id ORDER BY snapshot_at)
        AS valid_to,
    valid_to IS NULL AS is_current, rank, points, played, goals_diff
FROM (
    SELECT *, [rank, points, played, goals_diff] AS line FROM polled_standings
    QUALIFY line IS DISTINCT FROM lag(line) OVER (
        PARTITION BY league_id, season, team_id ORDER BY snapshot_at)
)
