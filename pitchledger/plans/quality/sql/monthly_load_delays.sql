-- All the delays whose quantiles approx_load_delay_quantiles estimates.
SELECT dataset, date_trunc('month', timezone('UTC', snapshot_at))::DATE AS month,
    list(floor((epoch_us(loaded_at) - epoch_us(snapshot_at)) / 1000000)::BIGINT) AS delays
FROM (
    SELECT 'fixtures' AS dataset, snapshot_at, loaded_at FROM fixture_rows
    UNION ALL SELECT 'standings', snapshot_at, loaded_at FROM standing_rows
)
GROUP BY 1, 2
