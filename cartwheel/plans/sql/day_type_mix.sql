-- Event-type counts among Bronze rows of 2026-04-15.
WITH trimmed AS (
  SELECT *, regexp_replace(event_timestamp, '^\s+|\s+$', '', 'g') AS t FROM bronze_events
)
SELECT event_type, count(*)::BIGINT AS event_count
FROM trimmed WHERE (CASE WHEN regexp_matches(t, '^(\d{4}-\d{2}-\d{2})(?:[T ].*)?$')
         THEN try_strptime(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE END) = DATE '2026-04-15'
GROUP BY event_type
