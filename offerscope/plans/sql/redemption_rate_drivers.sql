WITH dated AS (
  SELECT *, CAST(date_trunc('month', send_ts) AS DATE) AS month FROM offer_history
  WHERE send_ts IS NOT NULL AND redeemed IS NOT NULL),
months AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS prev, n, overall, lag(overall) OVER (ORDER BY month) AS prev_overall
  FROM (SELECT month, count(*) AS n, avg(redeemed) AS overall FROM dated GROUP BY month)),
long AS (
  SELECT month, redeemed, 'offer_type' AS dimension, offer_type AS value FROM dated
  UNION ALL SELECT month, redeemed, 'region', region FROM dated
  UNION ALL SELECT month, redeemed, 'subcategory', subcategory FROM dated
  UNION ALL SELECT month, redeemed, 'segment', segment FROM dated
  UNION ALL SELECT month, redeemed, 'loyalty_tier', loyalty_tier FROM dated
  UNION ALL SELECT month, redeemed, 'customer_journey', customer_journey FROM dated),
cells AS (
  SELECT l.month, dimension, value, count(*) / any_value(m.n) AS share, avg(redeemed) AS rate
  FROM long l JOIN months m ON l.month = m.month GROUP BY l.month, dimension, value),
pairs AS (
  SELECT m.month, m.prev_overall, c.dimension, c.value FROM months m JOIN cells c ON c.month = m.month WHERE m.prev IS NOT NULL
  UNION SELECT m.month, m.prev_overall, c.dimension, c.value FROM months m JOIN cells c ON c.month = m.prev),
joined AS (
  SELECT p.month, p.dimension, p.value, p.prev_overall, coalesce(a.share, 0) AS share, a.rate,
         coalesce(b.share, 0) AS prev_share, b.rate AS prev_rate
  FROM pairs p JOIN months m ON m.month = p.month
  LEFT JOIN cells a ON a.month = p.month AND a.dimension = p.dimension AND a.value IS NOT DISTINCT FROM p.value
  LEFT JOIN cells b ON b.month = m.prev AND b.dimension = p.dimension AND b.value IS NOT DISTINCT FROM p.value)
SELECT month, dimension, value, share, rate, prev_share, prev_rate,
       (share - prev_share) * (coalesce(prev_rate, prev_overall) - prev_overall) AS mix_effect,
       CASE WHEN share = 0 THEN 0 ELSE share * (rate - coalesce(prev_rate, prev_overall)) END AS rate_effect
FROM joined
