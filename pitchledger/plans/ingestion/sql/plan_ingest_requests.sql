-- uses: resolve_league_ids
SELECT target_id, endpoint, league_id, season, status_filter, folder,
    folder || '_' || replace(lower(league_name), ' ', '_') || '_season_' || season AS snapshot_name
FROM (
    SELECT *, unnest(['standings', 'fixtures']) AS endpoint,
        unnest([NULL, 'FT-AET-PEN']) AS status_filter,
        unnest(['standings', 'fixtures_completed']) AS folder
    FROM resolve_league_ids JOIN ingest_targets USING (target_id)
    WHERE outcome = 'resolved'
)
