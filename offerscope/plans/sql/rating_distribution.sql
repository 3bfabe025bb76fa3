WITH pairs AS (
  SELECT offer_title, subcategory, avg(redeemed) AS redemption_rate
  FROM offer_history GROUP BY offer_title, subcategory),
rated AS (
  SELECT CASE CAST(1 + floor(5 * (rank() OVER (ORDER BY redemption_rate DESC) - 1) / count(*) OVER ()) AS INTEGER)
           WHEN 1 THEN 'Very Good' WHEN 2 THEN 'Good' WHEN 3 THEN 'Average'
           WHEN 4 THEN 'Below Average' WHEN 5 THEN 'Poor' END AS rating
  FROM pairs WHERE redemption_rate IS NOT NULL),
per AS (SELECT rating, count(*)::BIGINT AS pairs FROM rated GROUP BY rating)
SELECT rating, pairs, pairs * 100.0 / sum(pairs) OVER () AS share_pct FROM per
