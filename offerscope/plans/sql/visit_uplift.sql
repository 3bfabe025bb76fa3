WITH known AS (
  SELECT * FROM offer_history
  WHERE visited IS NOT NULL AND redeemed IS NOT NULL AND subcategory IS NOT NULL AND segment IS NOT NULL
    AND region IS NOT NULL AND offer_type IS NOT NULL AND customer_journey IS NOT NULL),
usual AS (
  SELECT subcategory, segment, region, offer_type, customer_journey, avg(visited) AS expected
  FROM known WHERE redeemed = 0 GROUP BY ALL),
taken AS (
  SELECT k.*, u.expected FROM known k
  LEFT JOIN usual u USING (subcategory, segment, region, offer_type, customer_journey) WHERE redeemed = 1),
long AS (
  SELECT 'subcategory' AS dimension, subcategory AS value, visited, expected FROM taken
  UNION ALL SELECT 'segment', segment, visited, expected FROM taken
  UNION ALL SELECT 'region', region, visited, expected FROM taken
  UNION ALL SELECT 'offer_type', offer_type, visited, expected FROM taken),
sums AS (
  SELECT dimension, value, count(expected) AS matched, count(*) - count(expected) AS unmatched,
         avg(visited) FILTER (expected IS NOT NULL) AS visits, avg(expected) AS expected_visits
  FROM long GROUP BY ALL)
SELECT *, visits - expected_visits AS uplift,
       CASE WHEN expected_visits <> 0 THEN (visits - expected_visits) / expected_visits * 100 END AS uplift_pct
FROM sums
