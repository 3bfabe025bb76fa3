SELECT segment, offer_type, count(*)::BIGINT AS offers, coalesce(sum(redeemed), 0)::BIGINT AS redeemed,
       coalesce(sum(redeemed), 0) * 100.0 / count(*) AS rate
FROM offer_history WHERE segment IS NOT NULL AND offer_type IS NOT NULL GROUP BY 1, 2
