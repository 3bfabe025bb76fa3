SELECT CAST(date_trunc('week', send_ts) AS DATE) AS week_start, count(*)::BIGINT AS offers, avg(redeemed) AS achievement
FROM offer_history
WHERE send_ts IS NOT NULL AND subcategory = (SELECT min(subcategory) FROM offer_history)
GROUP BY 1
