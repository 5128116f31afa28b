-- Fragment: "pairs" with the features, the bias and the prediction of the standard formula.
WITH biased AS (
    SELECT *, 50000000 + 10 * (r[1] - r[2]) + 6 * (r[3] - r[4]) + 8 * (r[5] - r[6]) AS b,
        list_transform(r || [b], lambda n: (n::BIGINT * 0.000001)::DECIMAL(18, 6)) AS shown
    FROM (${pair_ratios})
)
SELECT * EXCLUDE (r, b, shown),
    shown[1] AS home_points_per_game, shown[2] AS away_points_per_game,
    shown[3] AS home_goal_diff_per_game, shown[4] AS away_goal_diff_per_game,
    shown[5] AS home_home_win_rate, shown[6] AS away_away_win_rate, shown[7] AS home_bias
FROM (${bias_indices})
