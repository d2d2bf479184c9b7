-- Silver rows breaking a rule, once per rule broken.
WITH s AS (
  SELECT event_id, timezone('UTC', processed_at) AS processed_at, event_type, price,
         timezone('UTC', event_timestamp) AS event_timestamp
  FROM silver_events
)
SELECT 'not_null' AS rule, 'event_id' AS column_name, * FROM s WHERE event_id IS NULL
UNION ALL SELECT 'in_set', 'event_type', * FROM s
  WHERE event_type IS NOT NULL AND event_type NOT IN ('view_item', 'add_to_cart', 'purchase')
UNION ALL SELECT 'between', 'price', * FROM s WHERE price IS NOT NULL AND (price::VARCHAR = 'nan' OR price < 0)
UNION ALL SELECT 'not_null', 'event_timestamp', * FROM s WHERE event_timestamp IS NULL
