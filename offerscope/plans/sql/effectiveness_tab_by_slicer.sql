WITH dated AS (SELECT *, reward_usd * 12.5 AS promo FROM offer_history WHERE send_ts IS NOT NULL),
s AS (
  SELECT 'All' AS slicer, 'All' AS choice, * FROM dated
  UNION ALL SELECT 'offer_type', offer_type, * FROM dated WHERE offer_type IS NOT NULL
  UNION ALL SELECT 'region', region, * FROM dated WHERE region IS NOT NULL
  UNION ALL SELECT 'subcategory', subcategory, * FROM dated WHERE subcategory IS NOT NULL
  UNION ALL SELECT 'segment', segment, * FROM dated WHERE segment IS NOT NULL
  UNION ALL SELECT 'loyalty_tier', loyalty_tier, * FROM dated WHERE loyalty_tier IS NOT NULL
  UNION ALL SELECT 'customer_journey', customer_journey, * FROM dated WHERE customer_journey IS NOT NULL),
v AS (
  SELECT slicer, choice, coalesce(sum((promo - incremental_revenue) * 0.85), 0) AS baseline_impact,
         coalesce(sum(incremental_revenue), 0) AS promo_lift, coalesce(sum(-promo * 0.10), 0) AS cannibalization,
         coalesce(sum(promo * 0.125), 0) AS distribution_impact, coalesce(sum(promo * 0.065), 0) AS channel_impact
  FROM s GROUP BY ALL),
m AS (
  SELECT slicer, choice, month, actual, count(*) OVER (PARTITION BY slicer, choice) AS months,
         row_number() OVER (PARTITION BY slicer, choice ORDER BY month) AS nr
  FROM (SELECT slicer, choice, strftime(send_ts, '%Y-%m') AS month, coalesce(sum(incremental_revenue), 0.0) AS actual FROM s GROUP BY ALL)),
f AS (
  SELECT slicer, choice, month, actual,
         actual * CASE WHEN months >= 3 AND nr = 2 THEN 1.2 WHEN months >= 3 AND nr = 4 THEN 1.1 ELSE 0.9 END AS forecast FROM m),
w AS (
  SELECT slicer, choice, strftime(date_trunc('week', send_ts), '%Y-%m-%d') AS week, coalesce(sum(visited), 0) AS visits,
         count(DISTINCT offer_id) AS codes, coalesce(sum(redeemed), 0) AS redeemed FROM s GROUP BY ALL),
c AS (
  SELECT slicer, choice, subcategory, coalesce(sum(achievement_rate), 0.0) AS total, count(DISTINCT offer_id) AS codes
  FROM s WHERE subcategory IS NOT NULL GROUP BY ALL),
t AS (
  SELECT slicer, choice, offer_title, count(*) AS offers, coalesce(sum(redeemed), 0) * 100.0 / count(*) AS achievement
  FROM s WHERE offer_title IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY slicer, choice ORDER BY achievement DESC, offer_title) AS best,
         row_number() OVER (PARTITION BY slicer, choice ORDER BY achievement, offer_title) AS worst FROM t),
out AS (
  SELECT slicer, choice, 'value_decomposition' AS panel, item, 'value' AS measure, value
  FROM v UNPIVOT (value FOR item IN (baseline_impact, promo_lift, cannibalization, distribution_impact, channel_impact))
  UNION ALL SELECT slicer, choice, 'monthly_vs_forecast', month, 'actual', actual FROM f
  UNION ALL SELECT slicer, choice, 'monthly_vs_forecast', month, 'forecast', forecast FROM f
  UNION ALL SELECT slicer, choice, 'monthly_vs_forecast', month, 'index_pct', (actual / nullif(forecast, 0) - 1) * 100 FROM f
  UNION ALL SELECT slicer, choice, 'weekly_visit_trend', week, 'visits', visits FROM w
  UNION ALL SELECT slicer, choice, 'weekly_visit_trend', week, 'distinct_offers', codes FROM w
  UNION ALL SELECT slicer, choice, 'weekly_visit_trend', week, 'redeemed', redeemed FROM w
  UNION ALL SELECT slicer, choice, 'weekly_visit_trend', week, 'visit_rate', visits * 100.0 / nullif(codes, 0) FROM w
  UNION ALL SELECT slicer, choice, 'weekly_visit_trend', week, 'achievement_rate', redeemed * 100.0 / nullif(codes, 0) FROM w
  UNION ALL SELECT slicer, choice, 'subcategory_achievement', subcategory, 'achievement_sum', total FROM c
  UNION ALL SELECT slicer, choice, 'subcategory_achievement', subcategory, 'distinct_offers', codes FROM c
  UNION ALL SELECT slicer, choice, 'subcategory_achievement', subcategory, 'achievement_pct', total * 100.0 / nullif(codes, 0) FROM c
  UNION ALL SELECT slicer, choice, 'top_offers', offer_title, 'rank', best FROM r WHERE best <= 10
  UNION ALL SELECT slicer, choice, 'top_offers', offer_title, 'offers', offers FROM r WHERE best <= 10
  UNION ALL SELECT slicer, choice, 'top_offers', offer_title, 'achievement_pct', achievement FROM r WHERE best <= 10
  UNION ALL SELECT slicer, choice, 'bottom_offers', offer_title, 'rank', worst FROM r WHERE worst <= 10
  UNION ALL SELECT slicer, choice, 'bottom_offers', offer_title, 'offers', offers FROM r WHERE worst <= 10
  UNION ALL SELECT slicer, choice, 'bottom_offers', offer_title, 'achievement_pct', achievement FROM r WHERE worst <= 10)
SELECT slicer, choice, panel, item, measure, value::DOUBLE AS value FROM out
