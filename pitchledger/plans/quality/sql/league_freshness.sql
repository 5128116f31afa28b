WITH polls AS (
    SELECT league_id, snapshot_at, updated_at, true AS is_standing FROM standing_rows
    UNION ALL SELECT league_id, snapshot_at, NULL, false FROM fixture_rows
)
SELECT league_id, max(updated_at) AS last_update,
    max(snapshot_at) FILTER (is_standing) AS last_standings_at,
    max(snapshot_at) FILTER (NOT is_standing) AS last_fixtures_at,
    ((SELECT epoch_us(max(snapshot_at)) FROM polls) - epoch_us(max(snapshot_at))) // 3600000000
        AS hours_behind,
    max(snapshot_at) <= (SELECT max(snapshot_at) FROM polls) - INTERVAL 24 HOUR AS stale
FROM polls WHERE league_id IS NOT NULL GROUP BY league_id
