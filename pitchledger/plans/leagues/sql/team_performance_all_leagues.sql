-- uses: identified_standings
SELECT DISTINCT ON (league_id, season, team_id)
    league_id, season, team_id, country, competition_name, team_name, rank, points, played,
    wins, draws, losses, goals_for, goals_against, goals_diff, form, updated_at,
    ${rounded_points_per_game}
FROM identified_standings
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY league_id, season)
ORDER BY snapshot_at DESC, row_id DESC
