-- The staged rows of the raw standings, with their origin.
-- uses: raw_documents
WITH documents AS (SELECT * FROM raw_documents)
${flattened_standings}
