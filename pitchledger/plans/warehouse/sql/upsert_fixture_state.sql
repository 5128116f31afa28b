-- uses: staged_fixtures
WITH sightings AS (
    SELECT *, snapshot_at AS seen_at, true AS archived FROM fixture_rows
    UNION ALL BY NAME
    SELECT *, landed_at AS seen_at, false AS archived FROM staged_fixtures
)
SELECT fixture_id, league_id, season, fixture_date, status_short, home_team_id, away_team_id,
    COLUMNS('_goals$'), seen_at,
    CASE WHEN archived THEN 'kept'
        WHEN bool_or(archived) OVER (PARTITION BY fixture_id) THEN 'updated'
        ELSE 'inserted' END AS action
FROM sightings
WHERE fixture_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fixture_id
    ORDER BY seen_at DESC, archived DESC, row_id DESC, load_id DESC, position) = 1
