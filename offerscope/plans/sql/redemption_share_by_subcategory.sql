WITH per AS (SELECT subcategory, coalesce(sum(redeemed), 0)::BIGINT AS redemptions
             FROM offer_history WHERE subcategory IS NOT NULL GROUP BY subcategory)
SELECT subcategory, redemptions, redemptions * 100.0 / nullif(sum(redemptions) OVER (), 0) AS share_pct FROM per
