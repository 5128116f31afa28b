-- uses: plan_ingest_requests, land_snapshots
WITH calls AS (
    SELECT target_id, endpoint, count(*) AS calls, count(file_path) AS valid,
        last(outcome ORDER BY fetched_at, response_id) AS last_outcome,
        last(http_status ORDER BY fetched_at, response_id) AS last_status
    FROM api_responses JOIN land_snapshots USING (response_id)
    GROUP BY target_id, endpoint
)
SELECT target_id, endpoint, league_id, season, coalesce(calls, 0) AS attempts,
    last_outcome, last_status,
    CASE WHEN last_outcome = 'api_error' THEN false WHEN last_status IN (408, 429) THEN true
        WHEN last_status // 100 = 4 THEN false ELSE true END AS worth_retrying
FROM (SELECT DISTINCT * FROM plan_ingest_requests) LEFT JOIN calls USING (target_id, endpoint)
WHERE coalesce(valid, 0) = 0
