WITH red AS (
  SELECT segment, customer_journey FROM offer_history
  WHERE redeemed = 1 AND segment IS NOT NULL AND customer_journey IS NOT NULL),
seg AS (SELECT segment, count(*) AS total FROM red GROUP BY segment),
jour AS (SELECT DISTINCT customer_journey FROM red),
pair AS (SELECT segment, customer_journey, count(*) AS n FROM red GROUP BY 1, 2)
SELECT seg.segment, jour.customer_journey, coalesce(pair.n, 0) / seg.total AS share
FROM seg CROSS JOIN jour
LEFT JOIN pair ON pair.segment = seg.segment AND pair.customer_journey = jour.customer_journey
