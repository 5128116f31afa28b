SELECT DISTINCT ON (fixture_id) fixture_id, league_id, status_short, home_goals, away_goals,
    snapshot_at AS first_seen_at,
    floor((epoch_us(snapshot_at) - epoch_us(fixture_date)) / 60000000)::BIGINT
        AS minutes_after_kickoff
FROM fixture_rows
WHERE fixture_id IS NOT NULL AND status_short IN ('FT', 'AET', 'PEN')
    AND home_goals IS NOT NULL AND away_goals IS NOT NULL
ORDER BY snapshot_at, row_id
