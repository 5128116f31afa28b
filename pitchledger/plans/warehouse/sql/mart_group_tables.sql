-- uses: stg_standings_all_groups, raw_documents
WITH seats AS (
    SELECT DISTINCT ON (g.league_id, g.season, response_index, group_index, team_id)
        g.*, landed_at, json_extract(doc, format(
            '$.response[{}].league.standings[{}][{}]', response_index, group_index, position)) AS e
    FROM stg_standings_all_groups g JOIN raw_documents USING (load_id)
    WHERE dataset = 'standings' AND g.league_id IS NOT NULL AND g.season IS NOT NULL
        AND team_id IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY g.league_id, g.season ORDER BY landed_at DESC, load_id DESC) = 1
    ORDER BY position
)
SELECT league_id, season, competition_name, group_name, response_index, group_index, team_id,
    e->>'$.team.name' AS team_name, rank, points, played, landed_at,
    try_cast(regexp_extract(COLUMNS('^wins$|^draws$|^losses$|^goals_'), '^-?\d+(\.\d+)?$')
        AS BIGINT),
    ${rounded_points_per_game}
FROM (
    SELECT *, e->>'$.all.win' AS wins, e->>'$.all.draw' AS draws, e->>'$.all.lose' AS losses,
        e->>'$.all.goals.for' AS goals_for, e->>'$.all.goals.against' AS goals_against,
        e->>'$.goalsDiff' AS goals_diff
    FROM seats
)
