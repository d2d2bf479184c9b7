-- The ten newest feed rows by time text.
SELECT (row_number() OVER (ORDER BY event_timestamp DESC NULLS LAST, user_id ASC NULLS FIRST,
          category ASC NULLS FIRST, price ASC NULLS FIRST))::INTEGER AS rank,
       event_timestamp, category, price, user_id
FROM purchase_feed ORDER BY rank LIMIT 10
