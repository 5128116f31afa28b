-- uses: table_from_results, current_match_predictions
WITH expectations AS (
    SELECT league_id, season, unnest([home_team_id, away_team_id]) AS team_id,
        3 * unnest([home_win_index, away_win_index]) + draw_index AS weighted,
        home_win_index + draw_index + away_win_index AS total
    FROM current_match_predictions WHERE home_team_id IS DISTINCT FROM away_team_id
)
SELECT league_id, season, team_id, points, count(total) AS remaining,
    (points + coalesce(sum((2000000 * weighted + total) // (2 * total)), 0)::BIGINT * 0.000001)
        ::DECIMAL(18, 6) AS projected_points,
    rank() OVER (PARTITION BY league_id, season ORDER BY projected_points DESC) AS projected_rank
FROM table_from_results LEFT JOIN expectations USING (league_id, season, team_id)
GROUP BY league_id, season, team_id, points
