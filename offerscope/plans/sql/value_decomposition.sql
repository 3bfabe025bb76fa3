WITH a AS (SELECT reward_usd * 12.5 AS promo_sales, incremental_revenue FROM offer_history),
s AS (SELECT coalesce(sum((promo_sales - incremental_revenue) * 0.85), 0.0) AS baseline_impact,
             coalesce(sum(incremental_revenue), 0.0) AS promo_lift,
             coalesce(sum(-promo_sales * 0.10), 0.0) AS cannibalization,
             coalesce(sum(promo_sales * 0.125), 0.0) AS distribution_impact,
             coalesce(sum(promo_sales * 0.065), 0.0) AS channel_impact FROM a)
SELECT 'baseline_impact' AS component, baseline_impact AS value FROM s
UNION ALL SELECT 'promo_lift', promo_lift FROM s
UNION ALL SELECT 'cannibalization', cannibalization FROM s
UNION ALL SELECT 'distribution_impact', distribution_impact FROM s
UNION ALL SELECT 'channel_impact', channel_impact FROM s
