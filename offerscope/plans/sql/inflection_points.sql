WITH cells AS (
  SELECT subcategory, segment, offer_type, avg(redeemed) AS rate0, avg(reward_usd) AS reward,
         count(DISTINCT customer_id)::BIGINT AS customers, avg(incremental_revenue) AS incr
  FROM offer_history
  WHERE send_ts IS NOT NULL AND subcategory IS NOT NULL AND segment IS NOT NULL AND offer_type IS NOT NULL
  GROUP BY 1, 2, 3),
signals AS (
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
req AS (SELECT c.subcategory, c.segment, c.offer_type, CAST(g.generosity AS INTEGER) AS generosity, 30 AS coverage, a.csub,
         round_even(g.generosity / 5.0, 0) * 5 AS g5
  FROM cells c CROSS JOIN (SELECT unnest(generate_series(5, 100, 5)) AS generosity) g
  LEFT JOIN alias a ON c.subcategory = a.subcategory),
cand AS (
  SELECT r.subcategory, r.segment, r.offer_type, r.generosity, r.generosity, c.constraint_id, c.insight, c.penalty, c.boost, c.ideal_low, c.ideal_high,
         row_number() OVER (PARTITION BY r.subcategory, r.segment, r.offer_type, r.generosity ORDER BY abs(c.level - r.g5), c.constraint_id) AS rn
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
  FROM req LEFT JOIN best b ON req.subcategory IS NOT DISTINCT FROM b.subcategory AND req.segment IS NOT DISTINCT FROM b.segment AND req.offer_type IS NOT DISTINCT FROM b.offer_type AND req.generosity IS NOT DISTINCT FROM b.generosity),
pts AS (
  SELECT m.subcategory, m.segment, m.offer_type, m.generosity, c.rate0, c.customers * m.coverage / 100.0 AS audience,
         CASE WHEN c.rate0 IS NOT NULL
              THEN least(1.0, greatest(0.01, c.rate0 + 0.2 * (1 - exp(-0.04 * m.generosity)) + m.boost - m.penalty)) END AS rate
  FROM matched m JOIN cells c ON m.subcategory = c.subcategory AND m.segment = c.segment AND m.offer_type = c.offer_type),
curve AS (
  SELECT subcategory, segment, offer_type, generosity, rate * 100 AS rate_pct, 6 * rate * audience - 6 * rate0 * audience AS incremental
  FROM pts),
sl AS (
  SELECT *, (coalesce(lead(rate_pct) OVER w, rate_pct) - coalesce(lag(rate_pct) OVER w, rate_pct))
            / (coalesce(lead(generosity) OVER w, generosity) - coalesce(lag(generosity) OVER w, generosity)) AS slope
  FROM curve WINDOW w AS (PARTITION BY subcategory, segment, offer_type ORDER BY generosity))
SELECT subcategory, segment, offer_type, min(generosity) FILTER (WHERE slope < 0.2)::INTEGER AS inflection_generosity,
       arg_min(rate_pct, generosity) FILTER (WHERE slope < 0.2) AS rate_pct
FROM sl GROUP BY 1, 2, 3
