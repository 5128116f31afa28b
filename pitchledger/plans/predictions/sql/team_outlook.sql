-- uses: current_standings
WITH rivals AS (
    SELECT league_id, season, team_id,
        (sum(COLUMNS('^points$|^goals_diff$|^played$|^home_|^away_')) OVER others)::BIGINT
    FROM current_standings
    WINDOW others AS (PARTITION BY league_id, season
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
), teams AS (
    SELECT league_id, season, team_id, COLUMNS('^points$|^goals_diff$|^played$|^home_|^away_')
    FROM current_standings
), pairs AS (
    SELECT league_id, season, team_id, unnest(['home', 'away']) AS venue,
        unnest([teams, rivals]) AS home, unnest([rivals, teams]) AS away
    FROM teams JOIN rivals USING (league_id, season, team_id)
)
SELECT league_id, season, team_id, venue,
    if(venue = 'home', home_win_index, away_win_index) AS win_index, draw_index,
    if(venue = 'home', away_win_index, home_win_index) AS loss_index
FROM (${scored_pairs})
