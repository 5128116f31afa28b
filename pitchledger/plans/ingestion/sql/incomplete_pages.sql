-- uses: raw_documents, scan_raw_sources
SELECT dataset, d.league_id, d.season, doc->>'$.parameters.status' AS status_filter,
    doc->>'$.parameters.from' AS from_day, doc->>'$.parameters.to' AS to_day,
    timezone('UTC', landed_at)::DATE AS day,
    max(page_total) AS pages_announced,
    count(DISTINCT page) FILTER (page BETWEEN 1 AND page_total) AS pages_stored
FROM raw_documents d JOIN scan_raw_sources USING (dataset, load_id)
WHERE dataset <> 'leagues' AND verdict = 'accepted' AND page_total > 1
    AND d.league_id IS NOT NULL AND d.season IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING pages_stored < pages_announced
