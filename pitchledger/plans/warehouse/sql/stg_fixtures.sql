-- uses: staged_fixtures
SELECT * EXCLUDE (load_id, landed_at, position) FROM staged_fixtures
