-- Each result with both sides' last standing polled before it.
-- uses: match_results, polled_standings
SELECT m.*, home, away
FROM match_results m
ASOF LEFT JOIN polled_standings home ON home.league_id = m.league_id AND home.season = m.season
    AND home.team_id = m.home_team_id AND m.fixture_date > home.snapshot_at
ASOF LEFT JOIN polled_standings away ON away.league_id = m.league_id AND away.season = m.season
    AND away.team_id = m.away_team_id AND m.fixture_date > away.snapshot_at
