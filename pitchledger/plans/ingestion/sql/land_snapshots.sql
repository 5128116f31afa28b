WITH texts AS (
    SELECT r.*, body AS raw_data, t.league_name, t.season,
        CASE endpoint WHEN 'standings' THEN 'standings'
            WHEN 'fixtures' THEN 'fixtures_completed' END AS folder
    FROM api_responses r LEFT JOIN ingest_targets t USING (target_id)
), checked AS (
    SELECT response_id, fetched_at,
        CASE WHEN league_name IS NULL OR season IS NULL OR folder IS NULL THEN 'no_request'
            WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            ELSE nullif(verdict, 'accepted') END AS rejection,
        CASE WHEN rejection IS NULL THEN format('raw/{}/{}_{}_{}_season_{}.json',
            folder, strftime(timezone('UTC', fetched_at), '%Y%m%dT%H%M%SZ'),
            folder, replace(lower(league_name), ' ', '_'), season) END AS file_path
    FROM (${judged_texts})
)
SELECT response_id,
    coalesce(rejection, if(
        row_number() OVER (PARTITION BY file_path ORDER BY fetched_at, response_id) = 1,
        'landed', 'name_taken')) AS outcome,
    file_path
FROM checked
