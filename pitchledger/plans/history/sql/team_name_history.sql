SELECT team_id, team_name, min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen,
    row_number() OVER (PARTITION BY team_id ORDER BY last_seen DESC, first_seen DESC, team_name) = 1
        AS is_current
FROM (
    SELECT team_id, team_name, snapshot_at FROM standing_rows
    UNION ALL SELECT home_team_id, home_team_name, snapshot_at FROM fixture_rows
    UNION ALL SELECT away_team_id, away_team_name, snapshot_at FROM fixture_rows
)
WHERE team_id IS NOT NULL AND team_name IS NOT NULL
GROUP BY team_id, team_name
