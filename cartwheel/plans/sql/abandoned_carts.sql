-- Session and product with an add to cart and no purchase.
SELECT session_id, product_id, min(user_id) AS user_id, max(event_timestamp) AS last_added_at, max(price) AS price
FROM silver_events a
WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL AND product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_events b
                  WHERE b.event_type = 'purchase' AND b.session_id = a.session_id AND b.product_id = a.product_id)
GROUP BY session_id, product_id
