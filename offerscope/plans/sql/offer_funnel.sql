WITH a AS (SELECT count(*) AS sent, coalesce(sum(opened), 0) AS opened, coalesce(sum(activated), 0) AS activated,
                  coalesce(sum(redeemed), 0) AS redeemed FROM offer_history)
SELECT 'Sent' AS stage, 1 AS stage_order, sent::BIGINT AS count, round_even(sent * 100.0 / nullif(sent, 0), 1) AS pct_of_sent FROM a
UNION ALL SELECT 'Opened', 2, opened::BIGINT, round_even(opened * 100.0 / nullif(sent, 0), 1) FROM a
UNION ALL SELECT 'Activated', 3, activated::BIGINT, round_even(activated * 100.0 / nullif(sent, 0), 1) FROM a
UNION ALL SELECT 'Redeemed', 4, redeemed::BIGINT, round_even(redeemed * 100.0 / nullif(sent, 0), 1) FROM a
