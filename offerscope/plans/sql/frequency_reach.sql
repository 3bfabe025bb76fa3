WITH t AS (SELECT count(DISTINCT customer_id) AS all_customers FROM offer_history)
SELECT duration_type, count(DISTINCT offer_id)::BIGINT AS distinct_offers, count(DISTINCT customer_id)::BIGINT AS distinct_customers,
       count(DISTINCT customer_id) * 100.0 / nullif(any_value(t.all_customers), 0) AS reach_pct
FROM offer_history, t WHERE duration_type IS NOT NULL GROUP BY 1
