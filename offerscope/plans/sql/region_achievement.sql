SELECT region, avg(redeemed) AS mean_redeemed, avg(achievement_rate) AS mean_achievement
FROM offer_history WHERE region IS NOT NULL GROUP BY region
