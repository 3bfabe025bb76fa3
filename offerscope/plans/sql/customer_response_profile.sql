SELECT customer_id, count(*)::BIGINT AS offers, count(DISTINCT offer_id)::BIGINT AS distinct_offers,
       coalesce(sum(redeemed), 0)::BIGINT AS redeemed, avg(redeemed) AS redemption_rate,
       coalesce(sum(reward_usd) FILTER (WHERE redeemed = 1), 0.0) AS reward_redeemed,
       min(send_ts) AS first_send, max(send_ts) AS last_send,
       arg_max_null(customer_journey, (send_ts, send_id)) FILTER (WHERE send_ts IS NOT NULL) AS last_journey
FROM offer_history GROUP BY customer_id
