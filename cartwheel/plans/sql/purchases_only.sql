-- Silver rows whose event type is exactly purchase.
SELECT event_id, timezone('UTC', event_timestamp) AS event_timestamp, user_id, session_id,
       event_type, product_id, category, price, platform, timezone('UTC', processed_at) AS processed_at
FROM silver_events WHERE event_type = 'purchase'
