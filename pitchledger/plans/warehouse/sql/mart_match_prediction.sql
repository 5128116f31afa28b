-- The build time, loaded_at, cannot be restated and is left out.
-- uses: staged_standings, staged_fixtures
${predicted_fixtures}
