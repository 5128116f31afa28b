WITH verdicts AS (
    SELECT league_id, unnest(['played', 'points', 'goals_diff', 'venue_split', 'form']) AS rule,
        unnest([
            played = wins + draws + losses,
            points = 3 * wins + draws,
            goals_diff = goals_for - goals_against,
            CASE WHEN wins + draws + losses + home_wins + home_draws + home_losses
                    + away_wins + away_draws + away_losses IS NOT NULL
                THEN wins = home_wins + away_wins AND draws = home_draws + away_draws
                    AND losses = home_losses + away_losses END,
            CASE WHEN form IS NOT NULL AND played IS NOT NULL
                THEN regexp_full_match(form, '[WDL]*') AND length(form) = least(played, 5) END
        ]) AS holds
    FROM (SELECT DISTINCT * FROM standing_rows)
)
SELECT league_id, rule, count(holds) AS checked, count(*) FILTER (NOT holds) AS failed
FROM verdicts GROUP BY league_id, rule
