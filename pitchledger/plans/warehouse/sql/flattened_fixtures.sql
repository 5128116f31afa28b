-- Fragment: the typed rows of the fixtures documents in "documents", with their origin.
SELECT load_id, landed_at, position, league_id, season,
    e->>'$.fixture.status.short' AS status_short, e->>'$.league.name' AS competition_name,
    e->>'$.teams.home.name' AS home_team_name, e->>'$.teams.away.name' AS away_team_name,
    n[1] AS fixture_id, n[2] AS home_team_id, n[3] AS away_team_id,
    n[4] AS home_goals, n[5] AS away_goals,
    n[6] AS fulltime_home_goals, n[7] AS fulltime_away_goals,
    try_cast(regexp_extract(e->>'$.fixture.date', '^\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)$')
        AS TIMESTAMPTZ) AS fixture_date
FROM (
    SELECT *, [
        e->'$.fixture.id', e->'$.teams.home.id', e->'$.teams.away.id',
        e->'$.goals.home', e->'$.goals.away',
        e->'$.score.fulltime.home', e->'$.score.fulltime.away'] AS numbers,
        ${typed_integers}
    FROM (
        SELECT load_id, landed_at, league_id, season, unnest(doc->'$.response[*]') AS e,
            generate_subscripts(doc->'$.response[*]', 1) - 1 AS position
        FROM documents WHERE dataset = 'fixtures'
    )
)
