-- Fragment: points per game in whole hundredths, halves away from zero.
(sign(points) * sign(played) * ((200 * abs(points) + abs(played)) // nullif(2 * abs(played), 0))
    * 0.01)::DECIMAL(18, 2) AS points_per_game
