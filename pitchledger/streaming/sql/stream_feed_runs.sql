WITH polls AS (
    SELECT league_id, snapshot_at, count(*) AS row_count,
        snapshot_at - INTERVAL 192 HOUR > lag(snapshot_at) OVER (
            PARTITION BY league_id ORDER BY snapshot_at) AS is_break
    FROM fixture_rows WHERE league_id IS NOT NULL GROUP BY league_id, snapshot_at
)
SELECT league_id, min(snapshot_at) AS run_start, max(snapshot_at) AS run_end, count(*) AS polls,
    sum(row_count)::BIGINT AS row_count
FROM (SELECT *, count(*) FILTER (is_break) OVER (
          PARTITION BY league_id ORDER BY snapshot_at) AS run FROM polls)
GROUP BY league_id, run
