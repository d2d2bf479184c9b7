-- Compaction keeps every Bronze row unchanged.
SELECT * FROM bronze_events
