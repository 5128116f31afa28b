-- uses: newest_fixtures
SELECT * EXCLUDE (loaded_at) FROM newest_fixtures
