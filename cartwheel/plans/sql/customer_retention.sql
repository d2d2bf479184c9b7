-- Buyers by the week of their first purchase, and the weeks in which they buy again.
WITH bought AS (
  SELECT user_id, date_trunc('week', event_timestamp)::DATE AS week, price,
         min(date_trunc('week', event_timestamp)::DATE) OVER (PARTITION BY user_id) AS cohort_week
  FROM silver_events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
), sized AS (
  SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM bought GROUP BY 1
)
SELECT cohort_week, (date_diff('day', cohort_week, week) // 7)::INTEGER AS week_number, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_id) AS active_buyers,
       CASE WHEN bool_or(NOT isfinite(price)) THEN sum(price)
            ELSE sum(CASE WHEN isfinite(price) THEN round(price * 100)::HUGEINT END)::DOUBLE / 100 END AS revenue
FROM bought JOIN sized USING (cohort_week)
GROUP BY cohort_week, week
