WITH base AS (
  SELECT s.scenario_id, avg(o.redeemed) AS rate0, avg(o.reward_usd) AS reward,
         count(DISTINCT o.customer_id)::BIGINT AS customers, avg(o.incremental_revenue) AS incr
  FROM scenarios s LEFT JOIN offer_history o
    ON o.subcategory = s.subcategory AND o.segment = s.segment AND o.offer_type = s.offer_type AND o.send_ts IS NOT NULL
   AND (s.window_start IS NULL OR CAST(o.send_ts AS DATE) >= s.window_start)
   AND (s.window_end IS NULL OR CAST(o.send_ts AS DATE) <= s.window_end)
  GROUP BY s.scenario_id),
c1 AS (
  SELECT s.scenario_id, s.generosity, s.coverage, CASE WHEN s.coverage > 80 AND s.generosity > 30 THEN 0.1 ELSE 0.0 END AS penalty,
         b.rate0, b.reward, b.customers * s.coverage / 100.0 AS audience
  FROM scenarios s JOIN base b ON s.scenario_id = b.scenario_id),
c2 AS (
  SELECT *, CASE WHEN rate0 IS NOT NULL AND generosity IS NOT NULL
                 THEN least(1.0, greatest(0.01, rate0 + 0.2 * (1 - exp(-0.04 * generosity)) - penalty)) END AS rate FROM c1),
c3 AS (SELECT *, rate * audience AS redemptions FROM c2),
c4 AS (SELECT *, 6 * redemptions AS revenue, redemptions * reward AS cost, 6 * redemptions - 6 * rate0 * audience AS incremental FROM c3)
SELECT scenario_id, penalty, rate, redemptions, revenue, cost, incremental, revenue - cost AS profit, incremental / nullif(cost, 0) AS roi FROM c4
