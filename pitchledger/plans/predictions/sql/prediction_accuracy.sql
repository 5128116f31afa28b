-- uses: prediction_backtest
SELECT league_id, season, count(*) AS matches, count(*) FILTER (hit) AS hits,
    avg(hit::INT) AS hit_rate, avg((outcome = 'HOME')::INT) AS always_home_rate,
    avg((home_win_index / total - (outcome = 'HOME')::INT) ** 2
        + (draw_index / total - (outcome = 'DRAW')::INT) ** 2
        + (away_win_index / total - (outcome = 'AWAY')::INT) ** 2) AS brier
FROM (SELECT *, home_win_index + draw_index + away_win_index AS total FROM prediction_backtest)
GROUP BY league_id, season
