-- Fragment: the performance mart over "staged_standings".
WITH featured AS (SELECT * FROM staged_standings WHERE competition_name = 'Allsvenskan')
SELECT DISTINCT ON (team_id)
    * EXCLUDE (load_id, landed_at, position, league_id, competition_season),
    ${rounded_points_per_game}
FROM featured
QUALIFY updated_at = max(updated_at) OVER ()
ORDER BY landed_at DESC, load_id DESC, position
