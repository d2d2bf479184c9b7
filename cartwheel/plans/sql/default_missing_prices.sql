-- Bronze with a missing price set to 0.0.
SELECT event_id, event_timestamp, user_id, session_id, event_type, product_id, category,
       coalesce(price, 0.0) AS price, platform
FROM bronze_events
