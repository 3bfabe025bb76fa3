WITH rows AS (
  SELECT duration_type, offer_type, redeemed = 1 AND redeem_ts <= as_of AS done,
         CASE WHEN redeemed = 1 AND redeem_ts <= as_of THEN greatest(floor((epoch_us(redeem_ts) - epoch_us(start_ts)) / 86400000000), 0)
              WHEN end_ts > as_of THEN floor((epoch_us(as_of) - epoch_us(start_ts)) / 86400000000)
              ELSE 1e15 END::BIGINT AS last_day
  FROM offer_history, (SELECT max(send_ts) AS as_of FROM offer_history)
  WHERE redeemed IS NOT NULL AND end_ts IS NOT NULL AND duration_type IS NOT NULL AND offer_type IS NOT NULL
    AND start_ts <= as_of AND NOT (redeemed = 1 AND redeem_ts IS NULL)),
days AS (SELECT DISTINCT duration_type, offer_type, last_day AS day FROM rows WHERE done),
risk AS (
  SELECT d.duration_type, d.offer_type, d.day, count(*) AS at_risk, count(*) FILTER (r.done AND r.last_day = d.day) AS redeemed
  FROM days d JOIN rows r ON r.duration_type = d.duration_type AND r.offer_type = d.offer_type AND r.last_day >= d.day GROUP BY ALL)
SELECT duration_type, offer_type, day, at_risk, redeemed,
       1 - product(1 - redeemed / at_risk) OVER (PARTITION BY duration_type, offer_type ORDER BY day) AS redeemed_share
FROM risk
