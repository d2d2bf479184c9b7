-- Files that a known snapshot lists and storage does not hold.
WITH latest AS (
  SELECT snapshot_id FROM table_snapshots
  QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) = 1)
SELECT f.file_path, min(s.table_name) AS table_name, count(DISTINCT f.snapshot_id) AS snapshot_count,
       bool_or(f.snapshot_id IN (SELECT snapshot_id FROM latest)) AS in_current, max(f.record_count) AS record_count
FROM snapshot_files f JOIN table_snapshots s USING (snapshot_id)
WHERE f.file_path NOT IN (SELECT file_path FROM file_listing)
GROUP BY f.file_path
