-- Feed rows of first-seen Bronze purchases, cleaned as Silver.
WITH one AS (
  SELECT DISTINCT ON (event_id) * FROM bronze_events WHERE event_id IS NOT NULL ORDER BY event_id
),
trimmed AS (
  SELECT *, regexp_replace(event_timestamp, '^\s+|\s+$', '', 'g') AS t FROM one
),
cleaned AS (
  SELECT event_id,
    CASE WHEN regexp_matches(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN timezone('UTC', try_strptime(
      regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 1) || 'T'
      || coalesce(nullif(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 2), ''), '00') || ':'
      || coalesce(nullif(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 3), ''), '00') || ':'
      || coalesce(nullif(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 4), ''), '00') || '.'
      || rpad(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 5), 6, '0')
      || CASE WHEN regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 6) IN ('', 'Z') THEN '+00:00'
              ELSE regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 6) END,
      '%Y-%m-%dT%H:%M:%S.%f%z')) END AS event_timestamp,
    user_id, session_id, event_type, product_id, category, coalesce(price, 0.0) AS price, platform
  FROM trimmed
)
SELECT CASE WHEN event_timestamp IS NULL THEN NULL
            WHEN microsecond(event_timestamp) % 1000000 = 0 THEN strftime(event_timestamp, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') || '.'
                 || rtrim(lpad(CAST(microsecond(event_timestamp) % 1000000 AS VARCHAR), 6, '0'), '0') END
         AS event_timestamp,
       category, price, user_id
FROM cleaned WHERE event_type = 'purchase'
