SELECT subcategory, coalesce(sum(achievement_rate), 0.0) AS achievement_sum, count(DISTINCT offer_id)::BIGINT AS distinct_offers,
       coalesce(sum(achievement_rate), 0.0) * 100.0 / nullif(count(DISTINCT offer_id), 0) AS achievement_pct
FROM offer_history WHERE subcategory IS NOT NULL GROUP BY 1
