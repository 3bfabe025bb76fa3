SELECT DISTINCT dimension, value FROM (
  SELECT 'offer_type' AS dimension, offer_type AS value FROM offer_history
  UNION ALL SELECT 'region', region FROM offer_history
  UNION ALL SELECT 'subcategory', subcategory FROM offer_history
  UNION ALL SELECT 'segment', segment FROM offer_history
  UNION ALL SELECT 'loyalty_tier', loyalty_tier FROM offer_history
  UNION ALL SELECT 'customer_journey', customer_journey FROM offer_history
  UNION ALL SELECT 'duration_type', duration_type FROM offer_history) WHERE value IS NOT NULL
