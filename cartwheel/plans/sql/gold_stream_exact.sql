-- Closed 10-minute purchase windows: end at or before the latest purchase time minus 10 minutes.
WITH p AS (
  SELECT timezone('UTC', event_timestamp) AS ts, category, price, user_id
  FROM silver_events WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL
),
w AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, ts, TIMESTAMP '2000-01-01') AS hour_start, category,
         CASE WHEN bool_or(NOT isfinite(price)) THEN sum(price)
            ELSE sum(CASE WHEN isfinite(price) THEN round(price * 100)::HUGEINT END)::DOUBLE / 100 END AS total_revenue,
         count(*)::BIGINT AS total_transactions,
         count(DISTINCT user_id)::BIGINT AS unique_buyers
  FROM p GROUP BY 1, 2
)
SELECT hour_start, hour_start + INTERVAL 10 MINUTE AS hour_end, category, total_revenue,
       total_transactions, unique_buyers
FROM w WHERE hour_start + INTERVAL 10 MINUTE <= (SELECT max(ts) FROM p) - INTERVAL 10 MINUTE
