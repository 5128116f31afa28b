-- The raw documents together with the landed responses, which sort after them.
-- uses: raw_documents, land_snapshots
SELECT dataset, [0, load_id] AS load_id, landed_at, league_id, season, doc FROM raw_documents
UNION ALL
SELECT endpoint, [1, response_id], fetched_at, NULL, NULL, try_cast(body AS JSON)
FROM api_responses JOIN land_snapshots USING (response_id) WHERE outcome = 'landed'
