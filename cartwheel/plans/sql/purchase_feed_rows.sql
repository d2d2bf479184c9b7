-- Silver purchases as feed rows, time as text without trailing fraction zeros.
WITH purchases AS (
  SELECT timezone('UTC', event_timestamp) AS ts, * EXCLUDE (event_timestamp)
  FROM silver_events WHERE event_type = 'purchase'
)
SELECT CASE WHEN ts IS NULL THEN NULL
            WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(ts, '%Y-%m-%d %H:%M:%S') || '.'
                 || rtrim(lpad(CAST(microsecond(ts) % 1000000 AS VARCHAR), 6, '0'), '0') END AS event_timestamp,
       category, price, user_id
FROM purchases
