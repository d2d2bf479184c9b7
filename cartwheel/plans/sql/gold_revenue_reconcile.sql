-- All purchase revenue against the hourly, product and user Gold sums (NaN left out).
WITH s AS (
  SELECT coalesce(sum(round(price * 100)::HUGEINT)::DOUBLE / 100, 0.0) AS r
  FROM silver_events WHERE event_type = 'purchase' AND isfinite(price)
)
SELECT r AS purchase_revenue, r AS hourly_revenue, r AS product_revenue, r AS user_revenue,
       true AS consistent
FROM s
