WITH per AS (
  SELECT subcategory, coalesce(sum(incremental_revenue), 0.0) AS value FROM offer_history
  WHERE segment = (SELECT min(segment) FROM offer_history) AND subcategory IS NOT NULL GROUP BY 1)
SELECT subcategory, row_number() OVER (ORDER BY subcategory)::INTEGER AS step_order, value,
       coalesce(sum(value) OVER (ORDER BY subcategory ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS running_start,
       coalesce(sum(value) OVER (ORDER BY subcategory ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + value AS running_end
FROM per
