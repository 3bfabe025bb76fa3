WITH d AS (SELECT *, CAST(send_ts AS DATE) AS day FROM offer_history WHERE send_ts IS NOT NULL),
c AS (
  SELECT d.send_id, d.redeemed,
         (SELECT count(*) FROM d p WHERE p.customer_id = d.customer_id AND p.day >= d.day - 30 AND p.day < d.day) AS prior_offers
  FROM d)
SELECT prior_offers::BIGINT AS prior_offers, count(*)::BIGINT AS offers, coalesce(sum(redeemed), 0)::BIGINT AS redeemed,
       avg(redeemed) AS redemption_rate
FROM c GROUP BY 1
