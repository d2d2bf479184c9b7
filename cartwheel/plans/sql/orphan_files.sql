-- Listed files no snapshot references, modified before 2026-04-26, outside hidden folders.
SELECT l.file_path, l.file_size_bytes, timezone('UTC', l.modified_at) AS modified_at
FROM file_listing l
WHERE l.modified_at < TIMESTAMPTZ '2026-04-26 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM snapshot_files f WHERE f.file_path = l.file_path)
  AND NOT regexp_matches(
        coalesce(nullif(regexp_extract(l.file_path, '^s3a://shoplake/warehouse/[^/]+/[^/]+/(.*)$', 1), ''),
                 l.file_path),
        '(^|/)[_.]')
