-- Current-snapshot files per table before and after compacting toward 512 MiB.
WITH cur AS (
  SELECT table_name, snapshot_id FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS pos
    FROM table_snapshots) WHERE pos = 1
),
files AS (
  SELECT c.table_name, c.snapshot_id, f.file_path, max(f.file_size_bytes) AS size
  FROM cur c JOIN snapshot_files f USING (snapshot_id)
  GROUP BY ALL
),
agg AS (
  SELECT c.table_name, c.snapshot_id,
         count(f.file_path)::BIGINT AS files_before,
         coalesce(sum(f.size), 0)::BIGINT AS bytes_before,
         count(*) FILTER (WHERE f.size < 0.75 * 536870912 OR f.size > 1.8 * 536870912)::BIGINT AS candidate_files,
         coalesce(sum(f.size) FILTER (WHERE f.size < 0.75 * 536870912 OR f.size > 1.8 * 536870912), 0) AS candidate_bytes,
         coalesce(bool_or(f.size > 1.8 * 536870912), false) AS any_large
  FROM cur c LEFT JOIN files f USING (table_name, snapshot_id)
  GROUP BY c.table_name, c.snapshot_id
)
SELECT table_name, snapshot_id AS current_snapshot_id, files_before, bytes_before, candidate_files,
       CASE WHEN candidate_files >= 5 OR any_large
            THEN files_before - candidate_files + greatest(1, ceil(candidate_bytes / 536870912.0))::BIGINT
            ELSE files_before END AS files_after
FROM agg
