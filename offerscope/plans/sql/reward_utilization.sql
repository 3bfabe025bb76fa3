WITH a AS (SELECT coalesce(sum(reward_usd), 0.0) AS total_reward,
                  coalesce(sum(reward_usd) FILTER (WHERE redeemed = 1), 0.0) AS utilized_reward FROM offer_history)
SELECT total_reward, utilized_reward,
       CASE WHEN total_reward > 0 THEN utilized_reward * 100.0 / total_reward ELSE 0.0 END AS utilization_pct FROM a
