-- uses: standings_before_kickoff
WITH pairs AS (SELECT * FROM standings_before_kickoff)
SELECT fixture_id, league_id, season, home.row_id AS home_row_id, away.row_id AS away_row_id,
    home_win_index, draw_index, away_win_index, suggested_pick, outcome,
    suggested_pick = outcome AS hit
FROM (${scored_pairs})
