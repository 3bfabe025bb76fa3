"""Quality control: per-offer violation flags, the daily quality table and its scorecards.

Rule tables (eligibility and journey rules) are small dimensions; they are de-duplicated per
key and joined with left equi-joins, which Spark broadcasts on its size estimate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.functions.dates import MICROS_PER_DAY, period_start
from offerscope.functions.numeric import pct
from offerscope.functions.text import display_label
from offerscope.operators.customer_order import with_earlier_overlap, with_previous_offer

FLAG_COLUMNS = ["timing_violation", "eligibility_violation", "generosity_violation", "journey_mismatch", "collision"]

QC_METRICS = ["qc_generosity_utilization", "qc_timing_compliance", "qc_eligibility_adherence",
              "qc_reactivation_correctness", "qc_consistency_weekly", "qc_coverage_saturation",
              "qc_journey_mismatch_error", "qc_collision_resolved"]

# The three lifecycle journeys as the quality reports name them (underscores shown as spaces).
QC_JOURNEYS = ("Early Life", "In-Life", "Lapsed")

# Score thresholds: above the first is the best status, above the second the middle one.
JOURNEY_STATUS = ("Working Well", "Can Be Reviewed", "Needs Attention")
METRIC_STATUS = ("On Target", "Review Suggested", "Urgent Attention")
NO_DATA = "No Data"


def _status(score: str, names: tuple[str, str, str]) -> F.Column:
    s = F.col(score)
    return (F.when(s.isNull(), F.lit(NO_DATA)).when(s > 90, F.lit(names[0]))
            .when(s > 70, F.lit(names[1])).otherwise(F.lit(names[2])))


def metric_status(mean_value: str) -> F.Column:
    """Target status of a quality metric's mean."""
    return _status(mean_value, METRIC_STATUS)


def offer_flags(offers: DataFrame, eligibility_rules: DataFrame, journey_rules: DataFrame,
                carry: DataFrame | None = None) -> DataFrame:
    """Every offer row with the five violation flags (never NULL) plus
    ``collision_redeemed_together``; repeats are kept.

    timing: sent after the offer period starts. eligibility: no rule for (segment, offer_type).
    generosity: the rule caps the reward and the reward exceeds the cap. journey mismatch: no
    journey rule for (customer_journey, offer_type). collision: an earlier offer of the same
    customer is still running when this one starts (``carry`` summarises earlier offers that
    are not among ``offers``; see ``with_earlier_overlap``).
    """
    elig = (eligibility_rules.groupBy("segment", "offer_type")
            .agg(F.max("max_reward_usd").alias("_cap"), F.lit(True).alias("_eligible")))
    jr = journey_rules.groupBy("customer_journey", "offer_type").agg(F.lit(True).alias("_journey_ok"))
    df = (with_earlier_overlap(offers, carry).join(elig, ["segment", "offer_type"], "left")
          .join(jr, ["customer_journey", "offer_type"], "left"))
    df = df.withColumns({
        "timing_violation": F.coalesce(F.col("send_ts") > F.col("start_ts"), F.lit(False)),
        "eligibility_violation": F.col("_eligible").isNull(),
        "generosity_violation": F.coalesce(F.col("_cap").isNotNull() & (F.col("reward_usd") > F.col("_cap")), F.lit(False)),
        "journey_mismatch": F.col("_journey_ok").isNull(),
    }).drop("_cap", "_eligible", "_journey_ok")
    return df.select(*offers.columns, *FLAG_COLUMNS, "collision_redeemed_together")


def qc_daily(flagged: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Daily quality metrics per journey from flagged offers (see ``QC_METRICS``).

    Groups are send date × journey (underscores shown as spaces); rows with a NULL date or
    journey form no group. A row's previous offer is the same customer's row with the next
    smaller ``(send_ts, send_id)``. Percentages with an empty base are NULL. ``source`` (the
    unflagged offers, default ``flagged``) feeds the per-customer summaries, so the flagging
    windows are evaluated once.
    """
    source = flagged if source is None else source
    journey = display_label("customer_journey")
    ever = (source.where(F.col("customer_journey").isNotNull())
            .groupBy(journey.alias("journey"))
            .agg(F.count_distinct("customer_id").alias("_journey_customers")))
    with_prev = with_previous_offer(flagged, ["customer_journey"], source)
    rows = with_prev.where(F.col("customer_journey").isNotNull())
    reward_red = F.when(F.col("redeemed") == 1, F.col("reward_usd"))
    leaving_lapsed = (F.col("prev_customer_journey") == "Lapsed") & (F.col("customer_journey") != "Lapsed")
    has_prev = F.col("prev_send_ts").isNotNull()
    within_week = F.timestamp_diff("MICROSECOND", F.col("prev_send_ts"), F.col("send_ts")) <= 7 * MICROS_PER_DAY
    agg = rows.groupBy(F.to_date("send_ts").alias("date"), journey.alias("journey")).agg(
        F.count(F.lit(1)).alias("offers_sent"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("reward_usd").alias("_reward"),
        F.sum(reward_red).alias("_reward_red"),
        F.count_if(~F.col("timing_violation")).alias("_timing_ok"),
        F.count_if(~F.col("eligibility_violation")).alias("_elig_ok"),
        F.count_if(leaving_lapsed).alias("_leave_lapsed"),
        F.count_if(leaving_lapsed & (F.col("customer_journey") == "In-Life")).alias("_reactivated"),
        F.count_if(has_prev).alias("_with_prev"),
        F.count_if(has_prev & within_week).alias("_within_week"),
        F.count_if(F.col("journey_mismatch")).alias("_mismatch"),
        F.count_if(F.col("collision")).alias("_colliding"),
        F.count_if(F.col("collision") & ~F.col("collision_redeemed_together")).alias("_resolved"),
    )
    out = agg.join(ever, "journey", "left")
    util = F.when(F.col("_reward") > 0, pct("_reward_red", "_reward")).otherwise(F.lit(0.0))
    return out.select(
        "date", "journey", "offers_sent", "unique_customers",
        F.coalesce(util, F.lit(0.0)).alias("qc_generosity_utilization"),
        pct("_timing_ok", "offers_sent").alias("qc_timing_compliance"),
        pct("_elig_ok", "offers_sent").alias("qc_eligibility_adherence"),
        pct("_reactivated", "_leave_lapsed").alias("qc_reactivation_correctness"),
        pct("_within_week", "_with_prev").alias("qc_consistency_weekly"),
        pct("unique_customers", "_journey_customers").alias("qc_coverage_saturation"),
        pct("_mismatch", "offers_sent").alias("qc_journey_mismatch_error"),
        pct("_resolved", "_colliding").alias("qc_collision_resolved"),
    )


def _journey_frame(qc: DataFrame) -> DataFrame:
    spark = qc.sparkSession
    return spark.createDataFrame([(j,) for j in QC_JOURNEYS], "journey string")


def qc_journey_scores(qc: DataFrame, journeys: tuple[str, ...] | None = None,
                      start: dt.date | str | None = None, end: dt.date | str | None = None,
                      invert_errors: bool = False) -> DataFrame:
    """Score each of the three journeys over a date range and journey selection.

    score = unweighted mean over the eight metrics of each metric's mean over the journey's
    days (NULLs skipped, metrics without values left out). With ``invert_errors`` the mismatch
    error rate enters as 100 minus it. Unselected journeys and NULL scores get 'No Data'.
    """
    sel = qc
    if start is not None:
        sel = sel.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        sel = sel.where(F.col("date") <= F.lit(end).cast("date"))
    if journeys is not None:
        sel = sel.where(F.col("journey").isin(list(journeys))) if journeys else sel.where(F.lit(False))
    err = F.col("qc_journey_mismatch_error")
    metric_cols = [F.col(m) for m in QC_METRICS if m != "qc_journey_mismatch_error"]
    metric_cols.append((F.lit(100.0) - err) if invert_errors else err)
    means = sel.groupBy("journey").agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(metric_cols)])
    arr = F.filter(F.array(*[F.col(f"m{i}") for i in range(len(metric_cols))]), lambda x: x.isNotNull())
    score = F.when(F.size(arr) > 0,
                   F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr))
    scored = means.select("journey", score.alias("score"))
    out = _journey_frame(qc).join(scored, "journey", "left")
    return out.select("journey", "score", _status("score", JOURNEY_STATUS).alias("status"))


def qc_metric_status(qc: DataFrame) -> DataFrame:
    """Mean of each quality metric over all daily rows, with its target status; eight rows."""
    agg = qc.agg(*[F.avg(m).alias(m) for m in QC_METRICS])
    rows = agg.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("mean_value"))
                                         for m in QC_METRICS])))
    return rows.withColumn("status", metric_status("mean_value"))


def qc_volume_trend(qc: DataFrame, grain: str = "week") -> DataFrame:
    """Offers sent and customer-days (daily unique customers summed) per week or month start."""
    return (qc.groupBy(period_start("date", grain).alias("period_start"))
            .agg(F.sum("offers_sent").alias("offers_sent"), F.sum("unique_customers").alias("customer_days")))


# Offer types the history is expected to carry, exactly as stored.
KNOWN_OFFER_TYPES = ("Cash_Back", "Percent_Off", "Bonus_Points", "Free_Item")

HISTORY_RULES = ["repeated_row", "null_send_ts", "null_customer_journey", "flag_not_binary",
                 "redeemed_not_activated", "redeemed_without_ts", "starts_before_send",
                 "redeemed_outside_period", "negative_reward", "unknown_offer_type"]


def offer_history_quality(offers: DataFrame) -> DataFrame:
    """Rows breaking each of ten data rules, with the table's row count; ten rows always.

    ``repeated_row`` is rows minus distinct rows; rows equal in ``send_id`` are copies, so the
    distinct count is that of ``send_id`` (a narrow exact distinct, not a shuffle of whole rows).
    """
    def not_binary(c: str) -> F.Column:
        return F.col(c).isNull() | ~F.col(c).isin(0, 1)

    conds = {
        "null_send_ts": F.col("send_ts").isNull(),
        "null_customer_journey": F.col("customer_journey").isNull(),
        "flag_not_binary": not_binary("opened") | not_binary("activated") | not_binary("redeemed"),
        "redeemed_not_activated": (F.col("redeemed") == 1) & (F.col("activated") == 0),
        "redeemed_without_ts": (F.col("redeemed") == 1) & F.col("redeem_ts").isNull(),
        "starts_before_send": F.col("send_ts") > F.col("start_ts"),
        "redeemed_outside_period": (F.col("redeem_ts") < F.col("start_ts")) | (F.col("redeem_ts") > F.col("end_ts")),
        "negative_reward": F.col("reward_usd") < 0,
        "unknown_offer_type": F.col("offer_type").isNotNull() & ~F.col("offer_type").isin(*KNOWN_OFFER_TYPES),
    }
    agg = offers.agg(F.count(F.lit(1)).alias("total"), F.count_distinct("send_id").alias("_distinct"),
                     *[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in conds.items()])
    agg = agg.withColumn("repeated_row", F.col("total") - F.col("_distinct"))
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("rows")) for r in HISTORY_RULES])
    return agg.select(F.inline(rows), F.col("total").cast("bigint").alias("total"))
