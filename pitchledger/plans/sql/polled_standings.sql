-- One row per league season, team and poll.
-- uses: identified_standings
SELECT * FROM identified_standings
QUALIFY row_number() OVER (
    PARTITION BY league_id, season, team_id, snapshot_at ORDER BY row_id DESC) = 1
