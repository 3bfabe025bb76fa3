WITH cells AS (
  SELECT subcategory, segment, offer_type, avg(redeemed) AS rate0, avg(reward_usd) AS reward,
         count(DISTINCT customer_id)::BIGINT AS customers, avg(incremental_revenue) AS incr
  FROM offer_history
  WHERE send_ts IS NOT NULL AND subcategory IS NOT NULL AND segment IS NOT NULL AND offer_type IS NOT NULL
  GROUP BY 1, 2, 3),
b1 AS (SELECT *, rate0 * customers AS base_redemptions FROM cells),
b2 AS (SELECT *, incr * base_redemptions * 6 AS base_revenue, base_redemptions * reward AS base_cost FROM b1)
SELECT subcategory, segment, offer_type, rate0, reward, customers, incr, base_redemptions, base_revenue, base_cost,
       base_revenue - 6 * base_redemptions AS base_incremental, base_revenue - base_cost AS base_profit,
       CASE WHEN base_cost = 0 THEN 0.0 ELSE (base_revenue - 6 * base_redemptions) / base_cost END AS base_roi
FROM b2
