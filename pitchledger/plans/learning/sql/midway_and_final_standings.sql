-- The rows of final_points_forecast, without the forecast.
-- uses: identified_standings
WITH usable AS (
    SELECT * FROM identified_standings WHERE season = '2023' AND points IS NOT NULL AND played > 0
), finals AS (
    SELECT DISTINCT ON (league_id, team_id) * FROM usable ORDER BY snapshot_at DESC, row_id DESC
)
SELECT DISTINCT ON (league_id, team_id) league_id, team_id,
    m.played AS midway_played, m.points AS midway_points,
    f.played AS final_played, f.points AS final_points
FROM finals f JOIN usable m USING (league_id, team_id)
WHERE f.played >= 10 AND 2 * m.played <= f.played
ORDER BY m.snapshot_at DESC, m.row_id DESC
