WITH signals AS (
  SELECT constraint_id, subcategory, segment, offer_type, generosity_numeric AS level, scenario_insight AS insight,
    CASE WHEN lower(scenario_insight) LIKE '%not recommended%' OR lower(scenario_insight) LIKE '%avoid%'
              OR lower(scenario_insight) LIKE '%discouraged%' THEN 0.2
         WHEN lower(scenario_insight) LIKE '%too low%' OR lower(scenario_insight) LIKE '%minimal uplift%' THEN 0.1
         ELSE 0.0 END AS penalty,
    CASE WHEN lower(scenario_insight) LIKE '%not recommended%' OR lower(scenario_insight) LIKE '%avoid%'
              OR lower(scenario_insight) LIKE '%discouraged%' THEN 0.0
         WHEN lower(scenario_insight) LIKE '%too low%' OR lower(scenario_insight) LIKE '%minimal uplift%' THEN 0.0
         WHEN lower(scenario_insight) LIKE '%good%' OR lower(scenario_insight) LIKE '%effective%'
              OR lower(scenario_insight) LIKE '%optimal%' THEN 0.05
         ELSE 0.0 END AS boost,
    list_filter(list_transform(string_split(split_part(scenario_insight, '%', 1), '–'),
                               lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                lambda x: regexp_matches(x, '^[0-9]+$')) AS pieces
  FROM scenario_constraints),
sig AS (
  SELECT constraint_id, subcategory, segment, offer_type, level, insight, penalty, boost,
         CASE WHEN len(pieces) = 2 THEN CAST(pieces[1] AS INTEGER) END AS ideal_low,
         CASE WHEN len(pieces) = 2 THEN CAST(pieces[2] AS INTEGER) END AS ideal_high
  FROM signals),
alias AS (SELECT subcategory, any_value(constraint_subcategory) AS csub FROM subcategory_aliases GROUP BY 1),
req AS (SELECT s.scenario_id, s.subcategory, s.segment, s.offer_type, s.generosity, s.coverage, a.csub,
         round_even(s.generosity / 5.0, 0) * 5 AS g5
  FROM scenarios s LEFT JOIN alias a ON s.subcategory = a.subcategory),
cand AS (
  SELECT r.scenario_id, r.generosity, c.constraint_id, c.insight, c.penalty, c.boost, c.ideal_low, c.ideal_high,
         row_number() OVER (PARTITION BY r.scenario_id ORDER BY abs(c.level - r.g5), c.constraint_id) AS rn
  FROM req r JOIN sig c ON c.subcategory = r.csub AND c.segment = r.segment AND c.offer_type = r.offer_type
   AND c.level IS NOT NULL AND r.generosity IS NOT NULL),
best AS (
  SELECT *, CASE WHEN ideal_low IS NOT NULL AND ideal_high IS NOT NULL AND generosity < ideal_low THEN 'below'
                 WHEN ideal_low IS NOT NULL AND ideal_high IS NOT NULL AND generosity > ideal_high THEN 'above' END AS pos
  FROM cand WHERE rn = 1),
matched AS (
  SELECT req.*, b.constraint_id, b.insight,
         coalesce(b.penalty, 0.0) + CASE WHEN b.pos IS NOT NULL THEN 0.05 ELSE 0.0 END AS penalty,
         coalesce(b.boost, 0.0) AS boost, b.pos AS range_position
  FROM req LEFT JOIN best b ON req.scenario_id IS NOT DISTINCT FROM b.scenario_id),
base AS (
  SELECT s.scenario_id, avg(o.redeemed) AS rate0, avg(o.reward_usd) AS reward,
         count(DISTINCT o.customer_id)::BIGINT AS customers, avg(o.incremental_revenue) AS incr
  FROM scenarios s LEFT JOIN offer_history o
    ON o.subcategory = s.subcategory AND o.segment = s.segment AND o.offer_type = s.offer_type AND o.send_ts IS NOT NULL
   AND (s.window_start IS NULL OR CAST(o.send_ts AS DATE) >= s.window_start)
   AND (s.window_end IS NULL OR CAST(o.send_ts AS DATE) <= s.window_end)
  GROUP BY s.scenario_id),
s1 AS (
  SELECT m.scenario_id, m.generosity, m.coverage, m.penalty, m.boost, b.rate0, b.reward, b.customers, b.incr,
         b.customers * m.coverage / 100.0 AS audience,
         CASE WHEN b.rate0 IS NOT NULL AND m.generosity IS NOT NULL
              THEN least(1.0, greatest(0.01, b.rate0 + 0.2 * (1 - exp(-0.04 * m.generosity)) + m.boost - m.penalty)) END AS rate,
         CASE WHEN m.generosity IS NOT NULL THEN b.rate0 * b.customers END AS base_redemptions
  FROM matched m JOIN base b ON m.scenario_id = b.scenario_id),
s2 AS (
  SELECT *, rate * audience AS redemptions, incr * base_redemptions * 6 AS base_revenue, base_redemptions * reward AS base_cost
  FROM s1),
s3 AS (
  SELECT *, 6 * redemptions AS revenue, redemptions * reward * (1 + penalty) AS cost, redemptions * reward AS offer_cost,
         base_revenue - 6 * base_redemptions AS base_incremental
  FROM s2),
scored AS (
  SELECT *, revenue - 6 * rate0 * audience AS incremental, revenue - cost AS profit,
         CASE WHEN cost = 0 THEN 0.0 ELSE (revenue - 6 * rate0 * audience) / cost END AS roi,
         CASE WHEN base_cost = 0 THEN 0.0 ELSE base_incremental / base_cost END AS base_roi
  FROM s3),
cmp AS (
  SELECT scenario_id, 'achievement_rate' AS metric, rate0 * 100 AS base, rate * 100 AS scenario FROM scored
  UNION ALL SELECT scenario_id, 'incremental_revenue', base_incremental, incremental FROM scored
  UNION ALL SELECT scenario_id, 'roi', base_roi * 100, roi * 100 FROM scored
  UNION ALL SELECT scenario_id, 'redemptions', base_redemptions, redemptions FROM scored)
SELECT scenario_id, metric, base, scenario, scenario - base AS delta,
       CASE WHEN scenario - base IS NULL THEN NULL WHEN scenario - base > 0 THEN 'up' ELSE 'down' END AS direction
FROM cmp
