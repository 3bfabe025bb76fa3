SELECT count(*)::BIGINT AS offers_sent, coalesce(sum(activated), 0)::BIGINT AS offers_activated,
       coalesce(sum(redeemed), 0)::BIGINT AS offers_redeemed, avg(activated) * 100 AS activation_rate,
       avg(redeemed) * 100 AS redemption_rate,
       CASE WHEN count(DISTINCT customer_id) > 0 THEN coalesce(sum(visited), 0) * 100.0 / count(DISTINCT customer_id) ELSE 0.0 END AS visit_rate,
       avg(CASE WHEN redeemed = 1 THEN floor(date_diff('microsecond', start_ts, redeem_ts) / 86400000000.0) END) AS avg_days_to_redeem,
       coalesce(sum(incremental_revenue), 0.0) AS incremental_revenue
FROM offer_history WHERE send_ts IS NOT NULL
