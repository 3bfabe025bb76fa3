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
alias AS (SELECT subcategory, any_value(constraint_subcategory) AS csub FROM subcategory_aliases GROUP BY 1)
SELECT constraint_id, subcategory, segment, offer_type, level, penalty, boost, ideal_low, ideal_high FROM sig
