-- Latest parseable Bronze event time.
WITH trimmed AS (
  SELECT *, regexp_replace(event_timestamp, '^\s+|\s+$', '', 'g') AS t FROM bronze_events
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$') THEN timezone('UTC', try_strptime(
      regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 1) || 'T'
      || coalesce(nullif(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 2), ''), '00') || ':'
      || coalesce(nullif(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 3), ''), '00') || ':'
      || coalesce(nullif(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 4), ''), '00') || '.'
      || rpad(regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 5), 6, '0')
      || CASE WHEN regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 6) IN ('', 'Z') THEN '+00:00'
              ELSE regexp_extract(t, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$', 6) END,
      '%Y-%m-%dT%H:%M:%S.%f%z')) END AS parsed_ts
  FROM trimmed
)
SELECT max(parsed_ts) AS latest_event FROM parsed
