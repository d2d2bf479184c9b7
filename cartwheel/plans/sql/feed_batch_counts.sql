-- Rows and distinct rows per feed batch.
SELECT batch_id, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM (SELECT event_timestamp, category, price, user_id, batch_id, count(*) AS n
      FROM purchase_feed GROUP BY ALL)
GROUP BY batch_id
