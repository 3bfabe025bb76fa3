"""Offer-group ROI and the ROI-enriched offer history.

A group is one (offer_id, segment, subcategory, offer_type). Its ROI divides mean incremental
revenue by mean achievement times the overall mean reward (at least 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROI_KEYS = ["offer_id", "segment", "subcategory", "offer_type"]


def _group_sums(offers: DataFrame) -> DataFrame:
    """Additive per-group sums, NULL keys kept, so one shuffle serves groups and global totals."""
    return offers.groupBy(*ROI_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("redeemed").alias("s_red"), F.count("redeemed").alias("n_red"),
        F.sum("incremental_revenue").alias("s_inc"), F.count("incremental_revenue").alias("n_inc"),
        F.sum("reward_usd").alias("s_rew"), F.count("reward_usd").alias("n_rew"))


def offer_roi(offers: DataFrame) -> DataFrame:
    """Per group with all four keys non-NULL: base_achievement, base_incremental_revenue, base_roi.

    The overall mean reward covers every row, NULL keys included. It is derived from the
    same per-group sums (a second, tiny aggregate over already-aggregated rows), so the fact
    table is read and shuffled once.
    """
    sums = _group_sums(offers)
    overall = sums.agg(F.try_divide(F.sum("s_rew"), F.sum("n_rew").cast("double")).alias("mean_reward"))
    m = F.when(F.col("mean_reward").isNotNull(), F.greatest(F.col("mean_reward"), F.lit(1.0)))
    keyed = sums.where(F.col("offer_id").isNotNull() & F.col("segment").isNotNull()
                       & F.col("subcategory").isNotNull() & F.col("offer_type").isNotNull())
    ach = F.try_divide(F.col("s_red").cast("double"), F.col("n_red").cast("double"))
    inc = F.try_divide(F.col("s_inc"), F.col("n_inc").cast("double"))
    out = keyed.crossJoin(F.broadcast(overall)).select(
        *ROI_KEYS, "rows", ach.alias("base_achievement"), inc.alias("base_incremental_revenue"), m.alias("m"))
    roi = F.try_divide(F.col("base_incremental_revenue"), F.col("base_achievement") * F.col("m"))
    return out.select(*ROI_KEYS, "rows", "base_achievement", "base_incremental_revenue", roi.alias("base_roi"))


def enrich_with_roi(offers: DataFrame, roi: DataFrame | None = None) -> DataFrame:
    """Every offer row with its group's ROI measures (NULL for rows with a NULL key).

    A left equi-join on the four keys: the group table is aggregated, so AQE broadcasts it
    when its measured size is small and otherwise runs a sort-merge join whose skewed
    partitions it splits.
    """
    roi = offer_roi(offers) if roi is None else roi
    measures = roi.select(*ROI_KEYS, "base_achievement", "base_incremental_revenue", "base_roi")
    return offers.join(measures, ROI_KEYS, "left")


def best_segments_by_roi(offers: DataFrame, offer_type: str | None = None) -> DataFrame:
    """Segments ranked by mean ROI over their offer rows, optionally for one offer type.

    Every row of a group carries the same ROI, so the row-weighted mean is the group ROI
    weighted by group size: it is computed from the group table without joining ROI back
    onto the fact rows.
    """
    roi = offer_roi(offers)
    sums = _group_sums(offers)
    if offer_type is not None:
        roi = roi.where(F.col("offer_type") == F.lit(offer_type))
        sums = sums.where(F.col("offer_type") == F.lit(offer_type))
    segments = sums.where(F.col("segment").isNotNull()).groupBy("segment").agg(F.lit(1).alias("_seen"))
    weighted = (roi.where(F.col("base_roi").isNotNull())
                .groupBy("segment")
                .agg(F.try_divide(F.sum(F.col("base_roi") * F.col("rows")), F.sum("rows").cast("double"))
                     .alias("mean_roi")))
    out = segments.join(weighted, "segment", "left").select("segment", "mean_roi")
    w = Window.orderBy(F.col("mean_roi").desc_nulls_last(), F.col("segment").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))
