-- Per-session events, purchases, purchase revenue and first and last time.
SELECT session_id, min(user_id) AS user_id, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       coalesce(CASE WHEN bool_or(event_type = 'purchase' AND NOT isfinite(price))
                     THEN sum(price) FILTER (WHERE event_type = 'purchase')
                     ELSE sum(CASE WHEN event_type = 'purchase' AND isfinite(price)
                                   THEN round(price * 100)::HUGEINT END)::DOUBLE / 100 END, 0.0) AS revenue,
       min(timezone('UTC', event_timestamp)) AS first_event_at,
       max(timezone('UTC', event_timestamp)) AS last_event_at
FROM silver_events WHERE session_id IS NOT NULL
GROUP BY session_id
