SELECT loyalty_tier, count(*)::BIGINT AS offers, avg(achievement_rate) AS mean_achievement
FROM offer_history WHERE loyalty_tier IS NOT NULL GROUP BY loyalty_tier
