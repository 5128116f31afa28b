-- All the points totals whose quantiles approx_points_benchmarks estimates.
-- uses: identified_standings
SELECT played, list(points) AS points
FROM (
    SELECT DISTINCT ON (league_id, season, team_id, played) * FROM identified_standings
    WHERE points IS NOT NULL AND played > 0 ORDER BY snapshot_at DESC, row_id DESC
)
GROUP BY played
