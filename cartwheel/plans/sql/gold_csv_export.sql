-- The top-20 product extract: products by exact revenue, then id and category.
WITH sales AS (
  SELECT product_id, category, CASE WHEN bool_or(NOT isfinite(price)) THEN sum(price)
            ELSE sum(CASE WHEN isfinite(price) THEN round(price * 100)::HUGEINT END)::DOUBLE / 100 END AS total_revenue, count(*)::BIGINT AS units_sold
  FROM silver_events WHERE event_type = 'purchase' GROUP BY product_id, category
)
SELECT product_id, category, total_revenue, units_sold
FROM sales
ORDER BY CASE WHEN isnan(total_revenue) THEN 0 ELSE 1 END, total_revenue DESC,
         product_id ASC NULLS FIRST, category ASC NULLS FIRST
LIMIT 20
