WITH a AS (SELECT send_id, reward_usd, incremental_revenue, reward_usd * 12.5 AS promo_sales FROM offer_history),
b AS (SELECT *, promo_sales - incremental_revenue AS base_sales, promo_sales * 0.10 AS markdown FROM a),
c AS (SELECT *, promo_sales - markdown AS promo_profit, incremental_revenue / (markdown + 0.000001) AS uplift_per_markdown FROM b)
SELECT send_id, promo_sales, base_sales, promo_sales + base_sales AS total_sales, base_sales * 0.85 AS baseline_impact,
       incremental_revenue AS promo_lift, -promo_sales * 0.10 AS cannibalization, promo_sales * 0.125 AS distribution_impact,
       promo_sales * 0.065 AS channel_impact, markdown, promo_profit, uplift_per_markdown,
       CASE WHEN uplift_per_markdown >= 5 THEN 'VERY GOOD' WHEN uplift_per_markdown >= 3 THEN 'GOOD'
            WHEN uplift_per_markdown >= 1.5 THEN 'QUESTION' ELSE 'REVIEW' END AS offer_rating,
       promo_sales * 0.15 AS forecast_sales_uplift, promo_profit * 0.15 AS forecast_profit_uplift,
       reward_usd * 0.5 AS forecast_volume_uplift
FROM c
