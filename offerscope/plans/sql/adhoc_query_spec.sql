WITH m AS (SELECT CASE WHEN avg(reward_usd) IS NULL THEN NULL ELSE greatest(avg(reward_usd), 1.0) END AS m FROM offer_history),
g AS (
  SELECT offer_id, segment, subcategory, offer_type,
         avg(incremental_revenue) / nullif(avg(redeemed) * (SELECT m FROM m), 0) AS base_roi
  FROM offer_history
  WHERE offer_id IS NOT NULL AND segment IS NOT NULL AND subcategory IS NOT NULL AND offer_type IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT o.segment, avg(g.base_roi) AS mean_roi, count(o.send_id)::BIGINT AS offers
FROM offer_history o LEFT JOIN g
  ON o.offer_id = g.offer_id AND o.segment = g.segment AND o.subcategory = g.subcategory AND o.offer_type = g.offer_type
WHERE o.segment IS NOT NULL
GROUP BY o.segment
