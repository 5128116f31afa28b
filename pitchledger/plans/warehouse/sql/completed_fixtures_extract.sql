SELECT DISTINCT ON (row_id) row_id, snapshot_at, league_id, fixture_id, fixture_date, status_short,
    home_team_id, away_team_id, COLUMNS('_goals$')
FROM fixture_rows
WHERE season = '2024' AND status_short IN ('FT', 'AET', 'PEN')
