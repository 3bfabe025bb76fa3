SELECT CAST(send_ts AS DATE) AS send_date, coalesce(sum(activated), 0)::BIGINT AS activated,
       coalesce(sum(redeemed), 0)::BIGINT AS redeemed
FROM offer_history WHERE send_ts IS NOT NULL GROUP BY 1
