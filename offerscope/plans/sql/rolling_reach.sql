WITH slices AS (
  SELECT send_ts::DATE AS day, customer_id, 'All' AS slicer, 'All' AS choice FROM offer_history WHERE send_ts IS NOT NULL
  UNION ALL
  SELECT day, customer_id, slicer, choice FROM (
    UNPIVOT (SELECT send_ts::DATE AS day, customer_id, offer_type, region, subcategory, segment, loyalty_tier, customer_journey, duration_type
             FROM offer_history WHERE send_ts IS NOT NULL)
    ON offer_type, region, subcategory, segment, loyalty_tier, customer_journey, duration_type INTO NAME slicer VALUE choice)),
active AS (SELECT slicer, choice, day, customer_id, count(*) AS offers FROM slices GROUP BY ALL),
dates AS (SELECT DISTINCT slicer, choice, day AS date, days FROM active, (SELECT unnest([7, 30, 90]) AS days))
SELECT d.slicer, d.choice, d.date, d.days, sum(a.offers)::BIGINT AS offers, count(DISTINCT a.customer_id) AS customers
FROM dates d JOIN active a ON a.slicer = d.slicer AND a.choice = d.choice AND a.day <= d.date AND a.day > d.date - d.days
GROUP BY ALL
