SELECT offer_title, arg_min(subcategory, send_id) FILTER (WHERE subcategory IS NOT NULL) AS subcategory,
       count(*)::BIGINT AS offers, coalesce(sum(redeemed), 0)::BIGINT AS redeemed, coalesce(sum(activated), 0)::BIGINT AS activated,
       coalesce(sum(incremental_revenue), 0.0) AS incremental_revenue,
       coalesce(sum(activated), 0) * 100.0 / count(*) AS activation_pct,
       coalesce(sum(redeemed), 0) * 100.0 / count(*) AS achievement_pct
FROM offer_history WHERE offer_title IS NOT NULL GROUP BY 1
