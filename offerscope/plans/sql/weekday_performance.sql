SELECT dayname(send_ts) AS weekday, isodow(send_ts)::INTEGER AS weekday_order, count(DISTINCT offer_id)::BIGINT AS distinct_offers,
       coalesce(sum(redeemed), 0)::BIGINT AS redeemed,
       round_even(coalesce(sum(redeemed), 0) * 100.0 / nullif(count(DISTINCT offer_id), 0), 2) AS rate
FROM offer_history WHERE send_ts IS NOT NULL GROUP BY 1, 2
