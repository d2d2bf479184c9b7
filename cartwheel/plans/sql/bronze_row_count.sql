-- Rows in Bronze.
SELECT count(*)::BIGINT AS row_count FROM bronze_events
