-- uses: raw_documents
SELECT dataset, to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS window_start,
    count(*) AS loads, count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'api_error') AS api_errors,
    count(*) FILTER (verdict = 'unreadable') AS unreadable,
    count(*) FILTER (loaded_at > landed_at + INTERVAL 2 HOUR) AS late
FROM raw_documents WHERE dataset <> 'leagues' GROUP BY 1, 2
