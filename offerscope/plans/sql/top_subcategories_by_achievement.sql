WITH per AS (
  SELECT subcategory, avg(achievement_rate) AS mean_achievement, avg(redeemed) AS redemption_rate,
         coalesce(sum(redeemed), 0)::BIGINT AS redemptions
  FROM offer_history WHERE subcategory IS NOT NULL GROUP BY subcategory)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY mean_achievement DESC NULLS LAST, subcategory)::INTEGER AS rank,
         subcategory, mean_achievement, redemption_rate, redemptions FROM per)
WHERE rank <= 10
