-- uses: standings_before_kickoff
WITH pairs AS (SELECT * FROM standings_before_kickoff), biased AS (
    SELECT outcome, 5 * (n // 9 + 1) AS ppg_weight, 3 * (n // 3 % 3 + 1) AS goal_diff_weight,
        4 * (n % 3 + 1) AS win_rate_weight,
        50000000 + ppg_weight * (r[1] - r[2]) + goal_diff_weight * (r[3] - r[4])
            + win_rate_weight * (r[5] - r[6]) AS b
    FROM (SELECT outcome, r, unnest(range(27)) AS n FROM (${pair_ratios}))
)
SELECT ppg_weight, goal_diff_weight, win_rate_weight, count(*) AS matches,
    count(*) FILTER (suggested_pick = outcome) AS hits,
    sum((home_win_index - 100 * (outcome = 'HOME')::INT) ** 2
        + (draw_index - 100 * (outcome = 'DRAW')::INT) ** 2
        + (away_win_index - 100 * (outcome = 'AWAY')::INT) ** 2)::BIGINT AS squared_error,
    rank() OVER (ORDER BY squared_error) AS place
FROM (${bias_indices})
GROUP BY 1, 2, 3
