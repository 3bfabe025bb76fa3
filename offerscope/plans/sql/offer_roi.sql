WITH m AS (SELECT CASE WHEN avg(reward_usd) IS NULL THEN NULL ELSE greatest(avg(reward_usd), 1.0) END AS m FROM offer_history),
g AS (
  SELECT offer_id, segment, subcategory, offer_type, avg(redeemed) AS base_achievement,
         avg(incremental_revenue) AS base_incremental_revenue
  FROM offer_history
  WHERE offer_id IS NOT NULL AND segment IS NOT NULL AND subcategory IS NOT NULL AND offer_type IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT g.*, g.base_incremental_revenue / nullif(g.base_achievement * m.m, 0) AS base_roi FROM g, m
