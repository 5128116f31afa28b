-- Each fixture's newest archived row.
SELECT * FROM fixture_rows
WHERE fixture_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY snapshot_at DESC, row_id DESC) = 1
