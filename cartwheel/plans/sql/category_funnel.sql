-- View, cart and purchase counts and sessions per UTC event day and category.
WITH s AS (
  SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date, category, session_id,
         count(*) FILTER (WHERE event_type = 'view_item') AS v,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS c,
         count(*) FILTER (WHERE event_type = 'purchase') AS p
  FROM silver_events GROUP BY ALL
),
f AS (
  SELECT event_date, category, sum(v)::BIGINT AS views, sum(c)::BIGINT AS carts, sum(p)::BIGINT AS purchases,
         count(*) FILTER (WHERE session_id IS NOT NULL AND v > 0)::BIGINT AS viewing_sessions,
         count(*) FILTER (WHERE session_id IS NOT NULL AND c > 0)::BIGINT AS carting_sessions,
         count(*) FILTER (WHERE session_id IS NOT NULL AND p > 0)::BIGINT AS buying_sessions
  FROM s GROUP BY event_date, category
)
SELECT *, CASE WHEN views > 0 THEN carts / views END AS view_to_cart,
       CASE WHEN carts > 0 THEN purchases / carts END AS cart_to_purchase
FROM f
