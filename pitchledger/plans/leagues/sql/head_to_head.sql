-- uses: match_results
SELECT team_a, team_b, count(*) AS games, count(*) FILTER (winner = team_a) AS a_wins,
    count(*) FILTER (winner IS NULL) AS draws, count(*) FILTER (winner = team_b) AS b_wins,
    sum(if(home_team_id = team_a, fulltime_home_goals, fulltime_away_goals))::BIGINT AS a_goals,
    sum(if(home_team_id = team_b, fulltime_home_goals, fulltime_away_goals))::BIGINT AS b_goals,
    max(fixture_date) AS last_date, last(winner ORDER BY fixture_date, fixture_id) AS last_winner
FROM (
    SELECT *, least(home_team_id, away_team_id) AS team_a,
        greatest(home_team_id, away_team_id) AS team_b,
        CASE outcome WHEN 'HOME' THEN home_team_id WHEN 'AWAY' THEN away_team_id END AS winner
    FROM match_results
)
GROUP BY team_a, team_b
