-- uses: newest_fixtures, current_standings
WITH pairs AS (
    SELECT f.*, home, away
    FROM newest_fixtures f
    LEFT JOIN current_standings home ON home.league_id = f.league_id AND home.season = f.season
        AND home.team_id = f.home_team_id
    LEFT JOIN current_standings away ON away.league_id = f.league_id AND away.season = f.season
        AND away.team_id = f.away_team_id
    WHERE f.status_short IN ('NS', 'TBD', 'PST')
)
SELECT fixture_id, league_id, season, fixture_date, home_team_id, away_team_id,
    list_count([home.row_id, away.row_id]) AS known_sides,
    home_win_index, draw_index, away_win_index, suggested_pick
FROM (${scored_pairs})
