WITH stages AS (
  SELECT customer_id, CAST(date_trunc('month', send_ts) AS DATE) AS month,
         arg_max(customer_journey, (send_ts, send_id)) AS stage
  FROM offer_history WHERE send_ts IS NOT NULL AND customer_journey IS NOT NULL GROUP BY 1, 2),
prev AS (SELECT *, lag(stage) OVER (PARTITION BY customer_id ORDER BY month) AS prev_stage FROM stages)
SELECT month, prev_stage AS from_stage, stage AS to_stage, count(*)::BIGINT AS customers
FROM prev WHERE prev_stage IS NOT NULL GROUP BY 1, 2, 3
