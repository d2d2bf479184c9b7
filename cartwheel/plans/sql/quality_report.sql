-- The four Silver rules: rows breaking each, and whether it passes.
WITH c AS (
  SELECT count(*)::BIGINT AS n,
         count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS r0,
         count(*) FILTER (WHERE event_type IS NOT NULL
                            AND event_type NOT IN ('view_item', 'add_to_cart', 'purchase'))::BIGINT AS r1,
         count(*) FILTER (WHERE price IS NOT NULL AND (isnan(price) OR price < 0))::BIGINT AS r2,
         count(*) FILTER (WHERE event_timestamp IS NULL)::BIGINT AS r3
  FROM silver_events
)
SELECT 'not_null' AS rule, 'event_id' AS column_name, n AS row_count, r0 AS unexpected_count, r0 = 0 AS success FROM c
UNION ALL SELECT 'in_set', 'event_type', n, r1, r1 = 0 FROM c
UNION ALL SELECT 'between', 'price', n, r2, r2 = 0 FROM c
UNION ALL SELECT 'not_null', 'event_timestamp', n, r3, r3 = 0 FROM c
