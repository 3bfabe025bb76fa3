WITH pairs AS (
  SELECT offer_title, subcategory, avg(redeemed) AS redemption_rate
  FROM offer_history GROUP BY offer_title, subcategory),
rated AS (
  SELECT offer_title, subcategory, redemption_rate,
         rank() OVER (ORDER BY redemption_rate DESC) AS rnk,
         count(*) OVER () AS p
  FROM pairs WHERE redemption_rate IS NOT NULL)
SELECT pairs.offer_title, pairs.subcategory, pairs.redemption_rate,
       CASE CAST(1 + floor(5 * (rated.rnk - 1) / rated.p) AS INTEGER)
         WHEN 1 THEN 'Very Good' WHEN 2 THEN 'Good' WHEN 3 THEN 'Average'
         WHEN 4 THEN 'Below Average' WHEN 5 THEN 'Poor' END AS rating
FROM pairs LEFT JOIN rated
  ON pairs.offer_title IS NOT DISTINCT FROM rated.offer_title
 AND pairs.subcategory IS NOT DISTINCT FROM rated.subcategory
