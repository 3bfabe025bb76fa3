WITH t AS (SELECT count(*) AS total FROM offer_history),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM offer_history)),
c AS (SELECT
  count(*) FILTER (WHERE send_ts IS NULL) AS null_send_ts,
  count(*) FILTER (WHERE customer_journey IS NULL) AS null_customer_journey,
  count(*) FILTER (WHERE opened IS NULL OR opened NOT IN (0, 1) OR activated IS NULL OR activated NOT IN (0, 1)
                   OR redeemed IS NULL OR redeemed NOT IN (0, 1)) AS flag_not_binary,
  count(*) FILTER (WHERE redeemed = 1 AND activated = 0) AS redeemed_not_activated,
  count(*) FILTER (WHERE redeemed = 1 AND redeem_ts IS NULL) AS redeemed_without_ts,
  count(*) FILTER (WHERE send_ts > start_ts) AS starts_before_send,
  count(*) FILTER (WHERE redeem_ts < start_ts OR redeem_ts > end_ts) AS redeemed_outside_period,
  count(*) FILTER (WHERE reward_usd < 0) AS negative_reward,
  count(*) FILTER (WHERE offer_type IS NOT NULL AND offer_type NOT IN ('Cash_Back', 'Percent_Off', 'Bonus_Points', 'Free_Item')) AS unknown_offer_type
  FROM offer_history)
SELECT rule, rows::BIGINT AS rows, t.total::BIGINT AS total FROM (
  SELECT 'repeated_row' AS rule, (SELECT total FROM t) - (SELECT n FROM d) AS rows
  UNION ALL SELECT 'null_send_ts', null_send_ts FROM c
  UNION ALL SELECT 'null_customer_journey', null_customer_journey FROM c
  UNION ALL SELECT 'flag_not_binary', flag_not_binary FROM c
  UNION ALL SELECT 'redeemed_not_activated', redeemed_not_activated FROM c
  UNION ALL SELECT 'redeemed_without_ts', redeemed_without_ts FROM c
  UNION ALL SELECT 'starts_before_send', starts_before_send FROM c
  UNION ALL SELECT 'redeemed_outside_period', redeemed_outside_period FROM c
  UNION ALL SELECT 'negative_reward', negative_reward FROM c
  UNION ALL SELECT 'unknown_offer_type', unknown_offer_type FROM c) x, t
