-- Whole-feed revenue (NaN ignored), rows and exact distinct buyers.
SELECT coalesce(sum(CASE WHEN isfinite(price) THEN round(price * 100)::HUGEINT END)::DOUBLE / 100, 0.0) AS total_revenue,
       count(*)::BIGINT AS transactions,
       count(DISTINCT nullif(user_id, ''))::BIGINT AS active_users
FROM purchase_feed
