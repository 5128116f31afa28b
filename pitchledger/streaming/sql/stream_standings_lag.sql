SELECT f.fixture_id, f.league_id, f.season, f.fixture_date, f.home_team_id,
    min(s.snapshot_at) AS reflected_at,
    (epoch_us(reflected_at) - epoch_us(f.fixture_date)) // 3600000000 AS lag_hours
FROM (
    SELECT DISTINCT fixture_id, league_id, season, fixture_date, home_team_id FROM fixture_rows
    WHERE status_short IN ('FT', 'AET', 'PEN') AND fixture_id IS NOT NULL AND league_id IS NOT NULL
        AND season IS NOT NULL AND fixture_date IS NOT NULL AND home_team_id IS NOT NULL
) f
LEFT JOIN standing_rows s ON s.league_id = f.league_id AND s.season = f.season
    AND s.team_id = f.home_team_id
    AND epoch(s.updated_at) >= floor(epoch(f.fixture_date) / 86400) * 86400
    AND epoch_us(s.snapshot_at) - epoch_us(f.fixture_date) BETWEEN 1 AND 504 * 3600000000
GROUP BY f.fixture_id, f.league_id, f.season, f.fixture_date, f.home_team_id
