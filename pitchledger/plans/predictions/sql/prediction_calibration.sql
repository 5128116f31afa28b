-- uses: prediction_backtest
SELECT forecast AS outcome, pct // 5 * 5 AS band, count(*) AS forecasts,
    count(*) FILTER (forecast = actual) AS happened, avg(pct) AS mean_index,
    100 * happened / forecasts AS observed_pct
FROM (
    SELECT outcome AS actual, unnest(['HOME', 'DRAW', 'AWAY']) AS forecast,
        unnest([home_win_index, draw_index, away_win_index]) AS pct
    FROM prediction_backtest WHERE home_row_id IS NOT NULL AND away_row_id IS NOT NULL
)
GROUP BY 1, 2
