WITH elig AS (SELECT segment, offer_type, max(max_reward_usd) AS cap FROM eligibility_rules GROUP BY 1, 2),
jr AS (SELECT DISTINCT customer_journey, offer_type FROM journey_rules),
joined AS (
  SELECT o.*, e.cap, e.segment IS NOT NULL AS has_rule, j.offer_type IS NOT NULL AS journey_ok
  FROM offer_history o
  LEFT JOIN elig e ON o.segment = e.segment AND o.offer_type = e.offer_type
  LEFT JOIN jr j ON o.customer_journey = j.customer_journey AND o.offer_type = j.offer_type),
flags AS (
  SELECT o.*,
    coalesce(o.send_ts > o.start_ts, false) AS timing_violation,
    NOT o.has_rule AS eligibility_violation,
    coalesce(o.cap IS NOT NULL AND o.reward_usd > o.cap, false) AS generosity_violation,
    NOT o.journey_ok AS journey_mismatch,
    coalesce(o.start_ts IS NOT NULL AND EXISTS (
      SELECT 1 FROM offer_history p
      WHERE p.customer_id = o.customer_id AND p.start_ts IS NOT NULL
        AND (p.start_ts < o.start_ts OR (p.start_ts = o.start_ts AND p.send_id < o.send_id))
        AND p.end_ts >= o.start_ts), false) AS collision,
    coalesce(o.start_ts IS NOT NULL AND o.redeemed = 1 AND EXISTS (
      SELECT 1 FROM offer_history p
      WHERE p.customer_id = o.customer_id AND p.start_ts IS NOT NULL AND p.redeemed = 1
        AND (p.start_ts < o.start_ts OR (p.start_ts = o.start_ts AND p.send_id < o.send_id))
        AND p.end_ts >= o.start_ts), false) AS together
  FROM joined o),
uniq AS (SELECT DISTINCT send_id, customer_id, send_ts, customer_journey FROM offer_history WHERE send_ts IS NOT NULL),
prev AS (
  SELECT send_id,
         lag(send_ts) OVER (PARTITION BY customer_id ORDER BY send_ts, send_id) AS prev_send_ts,
         lag(customer_journey) OVER (PARTITION BY customer_id ORDER BY send_ts, send_id) AS prev_journey
  FROM uniq),
ever AS (SELECT replace(customer_journey, '_', ' ') AS journey, count(DISTINCT customer_id) AS n
         FROM offer_history WHERE customer_journey IS NOT NULL GROUP BY 1),
r AS (
  SELECT f.*, prev.prev_send_ts, prev.prev_journey, replace(f.customer_journey, '_', ' ') AS journey,
         CAST(f.send_ts AS DATE) AS date,
         prev.prev_journey = 'Lapsed' AND f.customer_journey <> 'Lapsed' AS leaving
  FROM flags f JOIN prev ON f.send_id = prev.send_id
  WHERE f.send_ts IS NOT NULL AND f.customer_journey IS NOT NULL),
daily AS (
  SELECT r.date, r.journey, count(*)::BIGINT AS offers_sent, count(DISTINCT customer_id)::BIGINT AS unique_customers,
    CASE WHEN sum(reward_usd) > 0 THEN coalesce(sum(reward_usd) FILTER (WHERE redeemed = 1), 0) * 100.0 / sum(reward_usd) ELSE 0.0 END
      AS qc_generosity_utilization,
    count(*) FILTER (WHERE NOT timing_violation) * 100.0 / count(*) AS qc_timing_compliance,
    count(*) FILTER (WHERE NOT eligibility_violation) * 100.0 / count(*) AS qc_eligibility_adherence,
    count(*) FILTER (WHERE leaving AND customer_journey = 'In-Life') * 100.0 / nullif(count(*) FILTER (WHERE leaving), 0)
      AS qc_reactivation_correctness,
    count(*) FILTER (WHERE prev_send_ts IS NOT NULL AND date_diff('microsecond', prev_send_ts, send_ts) <= 7 * 86400000000)
      * 100.0 / nullif(count(*) FILTER (WHERE prev_send_ts IS NOT NULL), 0) AS qc_consistency_weekly,
    count(DISTINCT customer_id) * 100.0 / nullif(any_value(ever.n), 0) AS qc_coverage_saturation,
    count(*) FILTER (WHERE journey_mismatch) * 100.0 / count(*) AS qc_journey_mismatch_error,
    count(*) FILTER (WHERE collision AND NOT together) * 100.0 / nullif(count(*) FILTER (WHERE collision), 0) AS qc_collision_resolved
  FROM r LEFT JOIN ever ON r.journey = ever.journey
  GROUP BY r.date, r.journey)
SELECT * FROM daily
