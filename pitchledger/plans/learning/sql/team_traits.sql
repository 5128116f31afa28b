-- The rows of team_style_clusters, without the cluster.
-- uses: current_standings
SELECT league_id, season, team_id, goals_for / played AS scored_per_game,
    goals_against / played AS conceded_per_game, draws / played AS draw_share
FROM current_standings
WHERE played >= 10 AND goals_for IS NOT NULL AND goals_against IS NOT NULL AND draws IS NOT NULL
