-- Files and rows that each snapshot added to its parent's and removed from them.
WITH added AS (
  SELECT s.snapshot_id, count(*) AS files, sum(f.record_count) AS records
  FROM table_snapshots s JOIN snapshot_files f USING (snapshot_id)
  LEFT JOIN snapshot_files p ON p.snapshot_id = s.parent_snapshot_id AND p.file_path = f.file_path
  WHERE p.snapshot_id IS NULL GROUP BY 1
), removed AS (
  SELECT s.snapshot_id, count(*) AS files, sum(p.record_count) AS records
  FROM table_snapshots s JOIN snapshot_files p ON p.snapshot_id = s.parent_snapshot_id
  LEFT JOIN snapshot_files f ON f.snapshot_id = s.snapshot_id AND f.file_path = p.file_path
  WHERE f.snapshot_id IS NULL GROUP BY 1
), figures AS (
  SELECT s.*, parent_snapshot_id IS NULL OR parent_snapshot_id IN (SELECT snapshot_id FROM table_snapshots) AS comparable,
         coalesce(a.files, 0) AS af, coalesce(r.files, 0) AS rf, coalesce(a.records, 0) AS ar, coalesce(r.records, 0) AS rr
  FROM table_snapshots s LEFT JOIN added a USING (snapshot_id) LEFT JOIN removed r USING (snapshot_id)
)
SELECT snapshot_id, table_name, timezone('UTC', committed_at) AS committed_at, operation,
       CASE WHEN comparable THEN af END::BIGINT AS added_files, CASE WHEN comparable THEN rf END::BIGINT AS removed_files,
       CASE WHEN comparable THEN ar END::BIGINT AS added_records, CASE WHEN comparable THEN rr END::BIGINT AS removed_records,
       CASE WHEN comparable AND operation = 'replace' THEN ar = rr END AS rows_kept
FROM figures
