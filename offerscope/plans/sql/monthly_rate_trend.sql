WITH per AS (
  SELECT CAST(date_trunc('month', send_ts) AS DATE) AS p, count(*) AS offers, coalesce(sum(activated), 0) AS activated,
         coalesce(sum(redeemed), 0) AS redeemed
  FROM offer_history WHERE send_ts IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 MONTH)) AS DATE) AS p FROM per)
SELECT last_day(spine.p) AS month_end, coalesce(offers, 0)::BIGINT AS offers,
       coalesce(activated, 0)::BIGINT AS activated, coalesce(redeemed, 0)::BIGINT AS redeemed,
       activated * 100.0 / nullif(offers, 0) AS activation_rate, redeemed * 100.0 / nullif(offers, 0) AS redemption_rate,
       activated * 100.0 / nullif(offers, 0) - redeemed * 100.0 / nullif(offers, 0) AS drop_off
FROM spine LEFT JOIN per ON spine.p = per.p
