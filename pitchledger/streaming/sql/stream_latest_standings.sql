-- uses: staged_standings
SELECT DISTINCT ON (league_id, season, team_id)
    league_id, season, team_id, team_name, rank, points, played, goals_diff, updated_at, load_id,
    ${rounded_points_per_game}
FROM staged_standings
WHERE league_id IS NOT NULL AND season IS NOT NULL AND team_id IS NOT NULL
    AND updated_at IS NOT NULL
ORDER BY updated_at DESC, landed_at DESC, load_id DESC, position
