-- Fragment: "pairs", which has the standings "home" and "away", with their six ratios in whole
-- millionths, so that everything after this is integer arithmetic.
SELECT *, list_transform([
        [home.points, home.played], [away.points, away.played],
        [home.goals_diff, home.played], [away.goals_diff, away.played],
        [home.home_wins, home.home_wins + home.home_draws + home.home_losses],
        [away.away_wins, away.away_wins + away.away_draws + away.away_losses]
    ], lambda q: coalesce(sign(q[1]) * sign(q[2])
        * ((2000000 * abs(q[1]::HUGEINT) + abs(q[2])) // nullif(2 * abs(q[2]), 0)), 0)) AS r
FROM pairs
