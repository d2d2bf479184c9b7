-- One verdict over the four Silver rules.
WITH c AS (
  SELECT count(*) FILTER (WHERE event_id IS NULL) AS r0,
         count(*) FILTER (WHERE event_type IS NOT NULL
                            AND event_type NOT IN ('view_item', 'add_to_cart', 'purchase')) AS r1,
         count(*) FILTER (WHERE price IS NOT NULL AND (isnan(price) OR price < 0)) AS r2,
         count(*) FILTER (WHERE event_timestamp IS NULL) AS r3
  FROM silver_events
)
SELECT (r0 + r1 + r2 + r3) = 0 AS success,
       ((r0 > 0)::INT + (r1 > 0)::INT + (r2 > 0)::INT + (r3 > 0)::INT)::BIGINT AS failed_rules
FROM c
