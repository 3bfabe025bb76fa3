WITH u AS (
  SELECT 'offer_type' AS dimension, offer_type AS value, NULL::VARCHAR AS value2, redeemed FROM offer_history WHERE offer_type IS NOT NULL
  UNION ALL SELECT 'region', region, NULL, redeemed FROM offer_history WHERE region IS NOT NULL
  UNION ALL SELECT 'duration_type', duration_type, NULL, redeemed FROM offer_history WHERE duration_type IS NOT NULL
  UNION ALL SELECT 'customer_journey', customer_journey, NULL, redeemed FROM offer_history WHERE customer_journey IS NOT NULL
  UNION ALL SELECT 'segment_offer_type', segment, offer_type, redeemed FROM offer_history WHERE segment IS NOT NULL AND offer_type IS NOT NULL)
SELECT dimension, value, value2, count(*)::BIGINT AS offers, coalesce(sum(redeemed), 0)::BIGINT AS redeemed,
       coalesce(sum(redeemed), 0) * 100.0 / count(*) AS rate
FROM u GROUP BY 1, 2, 3
