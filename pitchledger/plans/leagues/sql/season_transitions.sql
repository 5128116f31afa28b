-- uses: current_standings
WITH main AS (
    SELECT DISTINCT ON (team_id, competition_season)
        team_id, competition_season, league_id, rank, points / played AS points_per_game
    FROM current_standings
    WHERE competition_season IS NOT NULL AND points IS NOT NULL AND played > 0
    ORDER BY played DESC, snapshot_at DESC, row_id DESC
)
SELECT this.*, later.league_id AS next_league_id, later.rank AS next_rank,
    later.points_per_game AS next_points_per_game,
    CASE WHEN later.league_id = this.league_id THEN 'stayed'
        WHEN later.league_id <> this.league_id THEN 'moved' ELSE 'absent' END AS move
FROM main this LEFT JOIN main later
    ON later.team_id = this.team_id AND later.competition_season = this.competition_season + 1
