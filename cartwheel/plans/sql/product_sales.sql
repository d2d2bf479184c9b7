-- Purchase revenue and units per product and category.
SELECT product_id, category,
       CASE WHEN bool_or(NOT isfinite(price)) THEN sum(price)
            ELSE sum(CASE WHEN isfinite(price) THEN round(price * 100)::HUGEINT END)::DOUBLE / 100 END AS total_revenue,
       count(*)::BIGINT AS units_sold
FROM silver_events WHERE event_type = 'purchase'
GROUP BY product_id, category
