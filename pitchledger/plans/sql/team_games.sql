-- Each result twice, once as each of its teams sees it.
-- uses: match_results
SELECT fixture_id, league_id, season, fixture_date, 'home' AS venue,
    home_team_id AS team_id, away_team_id AS opponent_id,
    fulltime_home_goals AS goals_for, fulltime_away_goals AS goals_against, home_points AS points
FROM match_results
UNION ALL
SELECT fixture_id, league_id, season, fixture_date, 'away', away_team_id, home_team_id,
    fulltime_away_goals, fulltime_home_goals, away_points
FROM match_results
