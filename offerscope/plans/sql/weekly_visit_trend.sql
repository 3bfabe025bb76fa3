SELECT CAST(date_trunc('week', send_ts) AS DATE) AS week_start, coalesce(sum(visited), 0)::BIGINT AS visits,
       count(DISTINCT offer_id)::BIGINT AS distinct_offers, coalesce(sum(redeemed), 0)::BIGINT AS redeemed,
       coalesce(sum(visited), 0) * 100.0 / nullif(count(DISTINCT offer_id), 0) AS visit_rate,
       coalesce(sum(redeemed), 0) * 100.0 / nullif(count(DISTINCT offer_id), 0) AS achievement_rate
FROM offer_history WHERE send_ts IS NOT NULL GROUP BY 1
