WITH bands(band, band_order) AS (VALUES ('$0-1', 1), ('$1-2', 2), ('$2-3', 3), ('$3-4', 4), ('$4+', 5)),
b AS (SELECT CASE WHEN reward_usd >= 0 AND reward_usd <= 1 THEN 1 WHEN reward_usd > 1 AND reward_usd <= 2 THEN 2
                  WHEN reward_usd > 2 AND reward_usd <= 3 THEN 3 WHEN reward_usd > 3 AND reward_usd <= 4 THEN 4
                  WHEN reward_usd > 4 THEN 5 END AS band_order, redeemed FROM offer_history),
per AS (SELECT band_order, count(*) AS offers, coalesce(sum(redeemed), 0) AS redeemed FROM b WHERE band_order IS NOT NULL GROUP BY 1)
SELECT band, bands.band_order::INTEGER AS band_order, coalesce(offers, 0)::BIGINT AS offers, coalesce(redeemed, 0)::BIGINT AS redeemed,
       redeemed * 100.0 / nullif(offers, 0) AS rate
FROM bands LEFT JOIN per ON bands.band_order = per.band_order
