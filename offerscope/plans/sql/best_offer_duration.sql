SELECT duration_type, avg(redeemed) AS mean_redeemed FROM offer_history
WHERE duration_type IS NOT NULL GROUP BY 1 HAVING avg(redeemed) IS NOT NULL
ORDER BY mean_redeemed DESC, duration_type LIMIT 1
