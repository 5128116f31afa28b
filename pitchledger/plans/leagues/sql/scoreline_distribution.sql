-- uses: match_results
SELECT league_id, fulltime_home_goals AS home_goals, fulltime_away_goals AS away_goals,
    count(*) AS matches, count(*) / sum(count(*)) OVER (PARTITION BY league_id) AS share,
    rank() OVER (PARTITION BY league_id ORDER BY count(*) DESC) AS frequency_rank
FROM match_results GROUP BY 1, 2, 3
