-- uses: table_from_results
SELECT league_id, season, team_id, played, points, goals_for, goals_against FROM table_from_results
