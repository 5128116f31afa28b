-- The staged rows of the raw fixtures, with their origin.
-- uses: raw_documents
WITH documents AS (SELECT * FROM raw_documents)
${flattened_fixtures}
