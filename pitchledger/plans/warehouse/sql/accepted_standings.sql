-- The rows of archive_standings, without their row_id.
-- uses: staged_standings, raw_documents
SELECT s.* EXCLUDE (load_id, landed_at, position), s.landed_at AS snapshot_at, d.loaded_at
FROM staged_standings s JOIN raw_documents d USING (load_id)
WHERE d.dataset = 'standings' AND d.verdict = 'accepted'
