-- Each team's latest archived standing in any competition, whole.
SELECT team_id, first(s ORDER BY updated_at DESC NULLS FIRST, points DESC NULLS FIRST,
    goals_diff DESC NULLS FIRST, row_id DESC) AS line
FROM standing_rows s GROUP BY team_id
