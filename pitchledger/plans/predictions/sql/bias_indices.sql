-- Fragment: "biased", which has the host's bias b in millionths, with the indices and the pick.
-- The arithmetic is in decimals, whose halves round away from zero.
SELECT * EXCLUDE (bias),
    least(greatest(round(30 - 0.15 * abs(2 * bias - 100)), 20), 35)::BIGINT AS draw_index,
    least(greatest(round((100 - draw_index) * 0.01 * bias), 15), 70)::BIGINT AS home_win_index,
    greatest(100 - home_win_index - draw_index, 15) AS away_win_index,
    ['HOME', 'DRAW', 'AWAY'][list_position([home_win_index, draw_index, away_win_index],
        greatest(home_win_index, draw_index, away_win_index))] AS suggested_pick
FROM (SELECT *, b::DECIMAL(26, 0) * 0.000001 AS bias FROM biased)
