-- Whole-feed revenue per non-empty category (NaN ignored).
SELECT category, coalesce(sum(CASE WHEN isfinite(price) THEN round(price * 100)::HUGEINT END)::DOUBLE / 100, 0.0) AS total_revenue
FROM purchase_feed WHERE category IS NOT NULL AND category <> ''
GROUP BY category
