-- uses: raw_documents
SELECT dataset, league_id, season,
    lag(day) OVER (PARTITION BY dataset, league_id, season ORDER BY day) + 1 AS gap_start,
    day - 1 AS gap_end, gap_end - gap_start + 1 AS days_missing
FROM (
    SELECT DISTINCT dataset, league_id, season, timezone('UTC', landed_at)::DATE AS day
    FROM raw_documents
    WHERE dataset <> 'leagues' AND verdict = 'accepted'
        AND league_id IS NOT NULL AND season IS NOT NULL
)
QUALIFY days_missing > 0
