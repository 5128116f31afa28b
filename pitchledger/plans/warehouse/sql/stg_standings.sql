-- uses: staged_standings
SELECT * EXCLUDE (load_id, landed_at, position) FROM staged_standings
