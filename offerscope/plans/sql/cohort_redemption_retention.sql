WITH m AS (
  SELECT customer_id, CAST(date_trunc('month', send_ts) AS DATE) AS month, count(*) AS offers, sum(redeemed) AS redeemed
  FROM offer_history WHERE send_ts IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m)
SELECT cohort_month, month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since_first,
       count(*)::BIGINT AS customers, sum(offers)::BIGINT AS offers, coalesce(sum(redeemed), 0)::BIGINT AS redeemed,
       coalesce(sum(redeemed), 0) * 100.0 / sum(offers) AS redemption_rate
FROM t GROUP BY 1, 2
