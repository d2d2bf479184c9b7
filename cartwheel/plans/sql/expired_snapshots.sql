-- Snapshots committed before 2026-04-28 that are not their table's latest.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS pos
  FROM table_snapshots
)
SELECT snapshot_id, table_name, timezone('UTC', committed_at) AS committed_at
FROM ranked WHERE pos > 1 AND committed_at < TIMESTAMPTZ '2026-04-28 00:00:00+00'
