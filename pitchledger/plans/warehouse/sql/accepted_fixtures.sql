-- The rows of archive_fixtures, without their row_id.
-- uses: staged_fixtures, raw_documents
SELECT s.* EXCLUDE (load_id, landed_at, position), s.landed_at AS snapshot_at, d.loaded_at
FROM staged_fixtures s JOIN raw_documents d USING (load_id)
WHERE d.dataset = 'fixtures' AND d.verdict = 'accepted'
