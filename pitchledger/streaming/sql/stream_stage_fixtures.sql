-- uses: staged_fixtures, raw_documents
SELECT load_id, position, landed_at, league_id, season, fixture_id, fixture_date, status_short,
    home_team_id, away_team_id, home_goals, away_goals
FROM staged_fixtures
WHERE load_id IN (
    SELECT load_id FROM raw_documents WHERE dataset = 'fixtures' AND verdict = 'accepted')
