WITH scored AS (
    SELECT fixture_id, snapshot_at, row_id, [fulltime_home_goals, fulltime_away_goals] AS score,
        lag(score) OVER (PARTITION BY fixture_id ORDER BY snapshot_at, row_id) AS previous
    FROM fixture_rows
    WHERE fixture_id IS NOT NULL AND status_short IN ('FT', 'AET', 'PEN')
        AND fulltime_home_goals IS NOT NULL AND fulltime_away_goals IS NOT NULL
)
SELECT fixture_id, count(DISTINCT score) AS scores_seen,
    first(score[1] ORDER BY snapshot_at, row_id) AS first_home,
    first(score[2] ORDER BY snapshot_at, row_id) AS first_away,
    last(score[1] ORDER BY snapshot_at, row_id) AS last_home,
    last(score[2] ORDER BY snapshot_at, row_id) AS last_away,
    max(snapshot_at) FILTER (score <> previous) AS last_changed_at,
    sign(first_home - first_away) <> sign(last_home - last_away) AS outcome_changed
FROM scored GROUP BY fixture_id HAVING scores_seen > 1
