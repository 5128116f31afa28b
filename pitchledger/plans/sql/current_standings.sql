-- Each team's newest row in each league season.
-- uses: identified_standings
SELECT * FROM identified_standings
QUALIFY row_number() OVER (
    PARTITION BY league_id, season, team_id ORDER BY snapshot_at DESC, row_id DESC) = 1
