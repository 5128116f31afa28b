-- uses: team_games, table_from_results
SELECT own.league_id, own.season, own.team_id, own.points, own.goals_diff,
    count(*) OVER (PARTITION BY own.league_id, own.season, own.points) AS tied_teams,
    coalesce(sum(g.points) FILTER (other.points = own.points), 0)::BIGINT AS tie_points,
    coalesce(sum(g.goals_for - g.goals_against) FILTER (other.points = own.points), 0)::BIGINT
        AS tie_goals_diff,
    rank() OVER (PARTITION BY own.league_id, own.season
        ORDER BY own.points DESC, tie_points DESC, tie_goals_diff DESC, own.goals_diff DESC) AS rank
FROM table_from_results own
JOIN team_games g USING (league_id, season, team_id)
JOIN table_from_results other
    ON other.league_id = g.league_id AND other.season = g.season AND other.team_id = g.opponent_id
GROUP BY own.league_id, own.season, own.team_id, own.points, own.goals_diff
