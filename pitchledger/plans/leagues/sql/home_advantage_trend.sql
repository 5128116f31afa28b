-- uses: match_results
SELECT ['league_season', 'league', 'season', 'all'][grouping(league_id, season) + 1] AS level,
    league_id, season, count(*) AS matches, count(*) FILTER (outcome = 'HOME') AS home_wins,
    count(*) FILTER (outcome = 'DRAW') AS draws, count(*) FILTER (outcome = 'AWAY') AS away_wins,
    avg((outcome = 'HOME')::INT) AS home_win_share,
    avg(fulltime_home_goals + fulltime_away_goals) AS goals_per_match,
    avg(fulltime_home_goals - fulltime_away_goals) AS home_goal_edge
FROM match_results GROUP BY CUBE (league_id, season) HAVING count(*) > 0
