-- Bronze rows that carry an event id.
SELECT * FROM bronze_events WHERE event_id IS NOT NULL
