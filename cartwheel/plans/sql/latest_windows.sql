-- The 20 newest 10-minute category windows, then by revenue.
WITH purchases AS (
  SELECT timezone('UTC', event_timestamp) AS ts, * EXCLUDE (event_timestamp)
  FROM silver_events WHERE event_type = 'purchase'
),
w AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, ts, TIMESTAMP '2000-01-01') AS hour_start, category,
         CASE WHEN bool_or(NOT isfinite(price)) THEN sum(price)
            ELSE sum(CASE WHEN isfinite(price) THEN round(price * 100)::HUGEINT END)::DOUBLE / 100 END AS total_revenue, count(*)::BIGINT AS total_transactions
  FROM purchases WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT (row_number() OVER (ORDER BY hour_start DESC, CASE WHEN isnan(total_revenue) THEN 0 ELSE 1 END,
          total_revenue DESC, category ASC NULLS FIRST))::INTEGER AS rank,
       hour_start, category, total_revenue, total_transactions
FROM w ORDER BY rank LIMIT 20
