WITH held AS (SELECT DISTINCT customer_id, offer_title FROM offer_history
              WHERE redeemed = 1 AND offer_title IS NOT NULL AND customer_id <> 'C0000000000'),
titles AS (SELECT offer_title, count(*) AS customers FROM held GROUP BY ALL),
pairs AS (SELECT a.offer_title, b.offer_title AS companion, count(*) AS both_n
          FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.offer_title <> b.offer_title GROUP BY ALL),
measured AS (SELECT p.offer_title, companion, both_n, both_n / (t.customers + o.customers - both_n)::DOUBLE AS similarity
             FROM pairs p JOIN titles t USING (offer_title) JOIN titles o ON o.offer_title = companion)
SELECT offer_title, (row_number() OVER (PARTITION BY offer_title ORDER BY similarity DESC, both_n DESC, companion))::INT AS rank,
       companion, both_n AS "both", similarity
FROM measured QUALIFY rank <= 5
