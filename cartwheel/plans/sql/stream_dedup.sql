-- Bronze rows with an id, one per id, columns unchanged.
SELECT DISTINCT ON (event_id) event_id, event_timestamp, user_id, session_id, event_type,
       product_id, category, price, platform
FROM bronze_events WHERE event_id IS NOT NULL ORDER BY event_id
