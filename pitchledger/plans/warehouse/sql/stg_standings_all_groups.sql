-- uses: raw_documents
WITH answers AS (
    SELECT load_id, league_id, season, unnest(doc->'$.response[*]') AS answer,
        generate_subscripts(doc->'$.response[*]', 1) - 1 AS response_index
    FROM raw_documents WHERE dataset = 'standings'
), team_lists AS (
    SELECT * EXCLUDE (answer), answer->>'$.league.name' AS competition_name,
        unnest(answer->'$.league.standings[*]') AS teams,
        generate_subscripts(answer->'$.league.standings[*]', 1) - 1 AS group_index
    FROM answers
), elements AS (
    SELECT * EXCLUDE (teams), unnest(teams->'$[*]') AS e,
        generate_subscripts(teams->'$[*]', 1) - 1 AS position
    FROM team_lists
), leaves AS (
    SELECT *, e->>'$.team.id' AS team_id, e->>'$.rank' AS rank, e->>'$.points' AS points,
        e->>'$.all.played' AS played, e->>'$.home.goals.for' AS home_goals_for,
        e->>'$.away.goals.for' AS away_goals_for
    FROM elements
)
SELECT load_id, response_index, group_index, position, league_id, season, competition_name,
    e->>'$.group' AS group_name,
    try_cast(regexp_extract(COLUMNS('^team_id$|^rank$|^points$|^played$|_goals_for$'),
        '^-?\d+(\.\d+)?$') AS BIGINT),
    e->>'$.description' AS description
FROM leaves
