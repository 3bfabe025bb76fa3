WITH per AS (
  SELECT offer_title, count(*)::BIGINT AS offers, coalesce(sum(redeemed), 0) * 100.0 / count(*) AS achievement_pct
  FROM offer_history WHERE offer_title IS NOT NULL GROUP BY offer_title)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY achievement_pct ASC, offer_title)::INTEGER AS rank, offer_title, offers, achievement_pct
  FROM per) WHERE rank <= 10
