SELECT duration_type, replace(duration_type, '_', ' ') AS label, count(*)::BIGINT AS offers, coalesce(sum(redeemed), 0)::BIGINT AS redeemed,
       coalesce(sum(redeemed), 0) * 100.0 / count(*) AS rate
FROM offer_history WHERE duration_type IS NOT NULL GROUP BY duration_type
