SELECT team_id, count(DISTINCT fixture_id) AS fixtures,
    count(DISTINCT fixture_id) FILTER (status_short IN ('NS', 'TBD', 'PST', 'CANC'))
        AS unplayed_fixtures,
    min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen
FROM (SELECT *, unnest([home_team_id, away_team_id]) AS team_id FROM fixture_rows)
ANTI JOIN standing_rows USING (team_id)
WHERE team_id IS NOT NULL
GROUP BY team_id
