-- Distinct feed rows over all five columns.
SELECT DISTINCT event_timestamp, category, price, user_id, batch_id FROM purchase_feed
