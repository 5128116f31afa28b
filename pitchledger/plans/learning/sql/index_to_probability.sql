-- The isotonic fit at a value is the greatest, over all starts at or below it, of the least win
-- rate of a stretch from that start to an end at or above it.
-- uses: prediction_backtest
WITH tallies AS (
    SELECT home_win_index, count(*) AS matches, count(*) FILTER (outcome = 'HOME') AS home_wins
    FROM prediction_backtest WHERE home_row_id IS NOT NULL AND away_row_id IS NOT NULL
    GROUP BY home_win_index
), running AS (
    SELECT *, sum(matches) OVER so_far AS n, sum(home_wins) OVER so_far AS won
    FROM tallies WINDOW so_far AS (ORDER BY home_win_index)
), stretches AS (
    SELECT *, list([n - matches, won - home_wins]) OVER (ORDER BY home_win_index) AS starts,
        list([n, won]) OVER (ORDER BY home_win_index DESC) AS ends
    FROM running
)
SELECT home_win_index, matches, home_wins,
    list_max([list_min([(e[2] - s[2]) / (e[1] - s[1]) FOR e IN ends]) FOR s IN starts])
        AS probability
FROM stretches
