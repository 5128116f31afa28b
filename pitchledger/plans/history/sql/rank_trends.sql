-- uses: identified_standings
WITH steps AS (
    SELECT *, lead(rank) OVER polls AS next_rank,
        epoch_us(lead(snapshot_at) OVER polls) - epoch_us(snapshot_at) AS held
    FROM (SELECT DISTINCT ON (league_id, season, team_id, snapshot_at) * FROM identified_standings
          WHERE rank IS NOT NULL AND played > 0 ORDER BY row_id DESC)
    WINDOW polls AS (PARTITION BY league_id, season, team_id ORDER BY snapshot_at)
)
SELECT league_id, season, team_id, arg_min(rank, snapshot_at) AS first_rank,
    arg_max(rank, snapshot_at) AS last_rank, min(rank) AS best_rank, max(rank) AS worst_rank,
    count(*) FILTER (rank <> next_rank) AS rank_changes,
    coalesce(max(rank - next_rank) FILTER (rank > next_rank), 0) AS biggest_climb,
    (coalesce(sum(held) FILTER (rank = 1), 0) // 1000000)::BIGINT AS seconds_on_top
FROM steps GROUP BY league_id, season, team_id
