-- uses: newest_fixtures
SELECT fixture_id,
    CASE WHEN status_short IN ('FT', 'AET', 'PEN') THEN 'finished'
        WHEN status_short IN ('NS', 'TBD', 'PST') AND fixture_date < deadline
        THEN 'overdue' END AS reason,
    status_short AS latest_status, fixture_date AS latest_date, last_unplayed_at
FROM newest_fixtures
JOIN (
    SELECT fixture_id, max(snapshot_at) AS last_unplayed_at,
        (SELECT max(snapshot_at) FROM fixture_rows) - INTERVAL 168 HOUR AS deadline
    FROM fixture_rows WHERE status_short IN ('NS', 'TBD', 'PST', 'CANC') GROUP BY fixture_id
) USING (fixture_id)
WHERE reason IS NOT NULL
