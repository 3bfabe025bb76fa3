WITH per AS (
  SELECT offer_title, avg(achievement_rate) AS mean_achievement, coalesce(sum(redeemed), 0)::BIGINT AS redemptions
  FROM offer_history WHERE offer_title IS NOT NULL GROUP BY offer_title
  HAVING avg(achievement_rate) IS NOT NULL),
ranked AS (
  SELECT 'top' AS side, row_number() OVER (ORDER BY mean_achievement DESC, offer_title)::INTEGER AS rank,
         offer_title, mean_achievement, redemptions FROM per
  UNION ALL
  SELECT 'bottom' AS side, row_number() OVER (ORDER BY mean_achievement ASC, offer_title)::INTEGER AS rank,
         offer_title, mean_achievement, redemptions FROM per)
SELECT * FROM ranked WHERE rank <= 5
