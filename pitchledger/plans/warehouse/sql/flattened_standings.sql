-- Fragment: the typed rows of the standings documents in "documents", with their origin.
SELECT load_id, landed_at, position, league_id, season, country, competition_name,
    e->>'$.team.name' AS team_name, e->>'$.form' AS form,
    n[1] AS competition_season, n[2] AS rank, n[3] AS team_id, n[4] AS points, n[5] AS goals_diff,
    n[6] AS played, n[7] AS wins, n[8] AS draws, n[9] AS losses,
    n[10] AS goals_for, n[11] AS goals_against,
    n[12] AS home_wins, n[13] AS home_draws, n[14] AS home_losses,
    n[15] AS away_wins, n[16] AS away_draws, n[17] AS away_losses,
    try_cast(regexp_extract(e->>'$.update', '^\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ) AS updated_at
FROM (
    SELECT *, [
        league_season, e->'$.rank', e->'$.team.id', e->'$.points', e->'$.goalsDiff',
        e->'$.all.played', e->'$.all.win', e->'$.all.draw', e->'$.all.lose',
        e->'$.all.goals.for', e->'$.all.goals.against',
        e->'$.home.win', e->'$.home.draw', e->'$.home.lose',
        e->'$.away.win', e->'$.away.draw', e->'$.away.lose'] AS numbers,
        ${typed_integers}
    FROM (
        SELECT load_id, landed_at, league_id, season,
            league->>'$.country' AS country, league->>'$.name' AS competition_name,
            league->'$.season' AS league_season,
            unnest(league->'$.standings[0][*]') AS e,
            generate_subscripts(league->'$.standings[0][*]', 1) - 1 AS position
        FROM (SELECT *, doc->'$.response[0].league' AS league FROM documents)
        WHERE dataset = 'standings'
    )
)
