-- Files listed only by snapshots that expiry at 2026-04-28 removes.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS pos
  FROM table_snapshots
),
flagged AS (
  SELECT snapshot_id, table_name,
         pos > 1 AND committed_at < TIMESTAMPTZ '2026-04-28 00:00:00+00' AS expiring
  FROM ranked
)
SELECT f.file_path, min(s.table_name) AS table_name, max(f.file_size_bytes) AS file_size_bytes
FROM snapshot_files f JOIN flagged s USING (snapshot_id)
GROUP BY f.file_path
HAVING bool_or(s.expiring) AND NOT bool_or(NOT s.expiring)
