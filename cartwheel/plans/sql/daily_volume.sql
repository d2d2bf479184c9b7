-- Bronze rows per date written at the start of the event-time text.
WITH trimmed AS (
  SELECT *, regexp_replace(event_timestamp, '^\s+|\s+$', '', 'g') AS t FROM bronze_events
)
SELECT CASE WHEN regexp_matches(t, '^(\d{4}-\d{2}-\d{2})(?:[T ].*)?$')
         THEN try_strptime(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE END AS event_date, count(*)::BIGINT AS event_count
FROM trimmed GROUP BY 1 ORDER BY 1 NULLS FIRST
