SELECT offer_type, 'visit_rate' AS measure, avg(visited) AS value FROM offer_history WHERE offer_type IS NOT NULL GROUP BY 1
UNION ALL
SELECT offer_type, 'activation_rate' AS measure, avg(activated) AS value FROM offer_history WHERE offer_type IS NOT NULL GROUP BY 1
