SELECT send_id, CAST(send_ts AS DATE) AS send_date,
       CAST(floor(date_diff('microsecond', start_ts, redeem_ts) / 86400000000.0) AS BIGINT) AS time_to_respond,
       dayname(redeem_ts) AS redeem_weekday, strftime(send_ts, '%Y-%m') AS offer_month,
       redeemed * reward_usd AS reward_utilized
FROM offer_history
