-- uses: documents_after_loading
SELECT dataset, count(load_id) AS documents
FROM (VALUES ('standings'), ('fixtures')) feeds(dataset)
LEFT JOIN documents_after_loading USING (dataset)
GROUP BY dataset
