-- uses: raw_documents
WITH typed_columns(model, column_name, path) AS (
    SELECT 'stg_standings', unnest(map_keys(paths)), unnest(map_values(paths))
    FROM (SELECT MAP {
        'rank': 'rank', 'team_id': 'team.id', 'points': 'points', 'goals_diff': 'goalsDiff',
        'played': 'all.played', 'wins': 'all.win', 'draws': 'all.draw', 'losses': 'all.lose',
        'goals_for': 'all.goals.for', 'goals_against': 'all.goals.against',
        'home_wins': 'home.win', 'home_draws': 'home.draw', 'home_losses': 'home.lose',
        'away_wins': 'away.win', 'away_draws': 'away.draw', 'away_losses': 'away.lose',
        'updated_at': 'update'} AS paths)
    UNION ALL
    SELECT 'stg_fixtures', unnest(map_keys(paths)), unnest(map_values(paths))
    FROM (SELECT MAP {
        'fixture_id': 'fixture.id', 'fixture_date': 'fixture.date',
        'home_team_id': 'teams.home.id', 'away_team_id': 'teams.away.id',
        'home_goals': 'goals.home', 'away_goals': 'goals.away',
        'fulltime_home_goals': 'score.fulltime.home',
        'fulltime_away_goals': 'score.fulltime.away'} AS paths)
), elements AS (
    SELECT 'stg_' || dataset AS model, load_id, unnest(items) AS e,
        generate_subscripts(items, 1) - 1 AS position
    FROM (SELECT *, CASE dataset WHEN 'fixtures' THEN (doc->'$.response[*]')
              WHEN 'standings' THEN (doc->'$.response[0].league.standings[0][*]') END AS items
          FROM raw_documents)
), leaves AS (
    SELECT model, load_id, position, column_name, e->>('$.' || path) AS raw_value,
        json_type(e, '$.' || path) AS kind
    FROM elements JOIN typed_columns USING (model)
    UNION ALL
    SELECT 'stg_standings', load_id, NULL, 'competition_season',
        doc->>'$.response[0].league.season', json_type(doc, '$.response[0].league.season')
    FROM raw_documents
    WHERE dataset = 'standings' AND json_array_length(doc, '$.response[0].league.standings[0]') > 0
)
SELECT * EXCLUDE (kind) FROM leaves
WHERE raw_value IS NOT NULL AND NOT CASE
    WHEN column_name IN ('updated_at', 'fixture_date')
        THEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            AND try_cast(raw_value AS TIMESTAMPTZ) IS NOT NULL
    ELSE (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(raw_value, '-?\d+'))
        AND try_cast(raw_value AS BIGINT) IS NOT NULL END
