"""Offer and subcategory rankings, the title summary and catalog ratings.

Top-k reports use ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k
followed by a merge of k rows per partition; row numbers are assigned to those k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.functions.numeric import pct, sum0, sum0_double
from offerscope.operators.windows import with_share

RATING_NAMES = ("Very Good", "Good", "Average", "Below Average", "Poor")


def _numbered(top: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def offer_summary(offers: DataFrame) -> DataFrame:
    """Per non-NULL title: first subcategory by send_id, volumes, revenue, activation and achievement %."""
    first_sub = F.min_by("subcategory", F.when(F.col("subcategory").isNotNull(), F.col("send_id")))
    agg = (offers.where(F.col("offer_title").isNotNull())
           .groupBy("offer_title")
           .agg(first_sub.alias("subcategory"), F.count(F.lit(1)).alias("offers"),
                sum0("redeemed").alias("redeemed"), sum0("activated").alias("activated"),
                sum0_double("incremental_revenue").alias("incremental_revenue")))
    return agg.select("offer_title", "subcategory", "offers", "redeemed", "activated", "incremental_revenue",
                      pct("activated", "offers").alias("activation_pct"),
                      pct("redeemed", "offers").alias("achievement_pct"))


def _title_rates(offers: DataFrame) -> DataFrame:
    return (offers.where(F.col("offer_title").isNotNull())
            .groupBy("offer_title")
            .agg(F.count(F.lit(1)).alias("offers"), sum0("redeemed").alias("redeemed"))
            .select("offer_title", "offers", pct("redeemed", "offers").alias("achievement_pct")))


def top_offers(offers: DataFrame, k: int = 10, ascending: bool = False) -> DataFrame:
    """The ``k`` titles with the highest (or lowest) achievement %, ties by title."""
    rates = _title_rates(offers)
    pct_order = F.col("achievement_pct").asc_nulls_last() if ascending else F.col("achievement_pct").desc_nulls_last()
    order = [pct_order, F.col("offer_title").asc()]
    top = rates.orderBy(*order).limit(k)
    return _numbered(top, order).select("rank", "offer_title", "offers", "achievement_pct")


def bottom_offers(offers: DataFrame, k: int = 10) -> DataFrame:
    return top_offers(offers, k, ascending=True)


def title_achievement_extremes(offers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best and ``k`` worst titles by mean stored achievement, with redemptions."""
    per = (offers.where(F.col("offer_title").isNotNull())
           .groupBy("offer_title")
           .agg(F.avg("achievement_rate").alias("mean_achievement"), sum0("redeemed").alias("redemptions"))
           .where(F.col("mean_achievement").isNotNull()))
    top_order = [F.col("mean_achievement").desc(), F.col("offer_title").asc()]
    bottom_order = [F.col("mean_achievement").asc(), F.col("offer_title").asc()]
    top = _numbered(per.orderBy(*top_order).limit(k), top_order).withColumn("side", F.lit("top"))
    bottom = _numbered(per.orderBy(*bottom_order).limit(k), bottom_order).withColumn("side", F.lit("bottom"))
    cols = ["side", "rank", "offer_title", "mean_achievement", "redemptions"]
    return top.select(*cols).unionByName(bottom.select(*cols))


def top_subcategories_by_achievement(offers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` subcategories with the highest mean stored achievement (NULL means last)."""
    per = (offers.where(F.col("subcategory").isNotNull())
           .groupBy("subcategory")
           .agg(F.avg("achievement_rate").alias("mean_achievement"),
                F.avg("redeemed").alias("redemption_rate"), sum0("redeemed").alias("redemptions")))
    order = [F.col("mean_achievement").desc_nulls_last(), F.col("subcategory").asc()]
    return _numbered(per.orderBy(*order).limit(k), order).select(
        "rank", "subcategory", "mean_achievement", "redemption_rate", "redemptions")


def best_offer_duration(offers: DataFrame) -> DataFrame:
    """The duration type with the highest mean redemption; ties to the type sorting first."""
    per = (offers.where(F.col("duration_type").isNotNull())
           .groupBy("duration_type").agg(F.avg("redeemed").alias("mean_redeemed"))
           .where(F.col("mean_redeemed").isNotNull()))
    return per.orderBy(F.col("mean_redeemed").desc(), F.col("duration_type").asc()).limit(1)


def offer_ratings(offers: DataFrame) -> DataFrame:
    """Rate every (title, subcategory) pair Very Good … Poor by redemption rate.

    Among the P pairs with a rate, ``rank = 1 + pairs with a strictly higher rate`` and the
    rating index is ``1 + floor(5 * (rank - 1) / P)``; equal rates share a rating. The rank is
    computed on the distinct rates (a cumulative count over a much smaller table) and joined
    back, so no window ever orders all pairs in one partition.
    """
    pairs = (offers.groupBy("offer_title", "subcategory")
             .agg(F.avg("redeemed").alias("redemption_rate")))
    rated = pairs.where(F.col("redemption_rate").isNotNull())
    per_rate = rated.groupBy("redemption_rate").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("redemption_rate").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_rate.select(
        "redemption_rate",
        (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).alias("rank"),
        F.sum("n").over(Window.partitionBy()).alias("p"))
    idx = (F.floor(F.lit(5) * (F.col("rank") - 1) / F.col("p")) + 1).cast("int")
    names = F.array(*[F.lit(n) for n in RATING_NAMES])
    ranked = ranks.select("redemption_rate", F.element_at(names, idx).alias("rating"))
    return (pairs.join(ranked, "redemption_rate", "left")
            .select("offer_title", "subcategory", "redemption_rate", "rating"))


def rating_distribution(ratings: DataFrame, selected: list[str] | tuple[str, ...] = RATING_NAMES) -> DataFrame:
    """Pairs and share per rating among the pairs whose rating is in ``selected``."""
    kept = filter_ratings(ratings, selected)
    per = kept.groupBy("rating").agg(F.count(F.lit(1)).alias("pairs"))
    return with_share(per, "pairs")


def filter_ratings(ratings: DataFrame, selected: list[str] | tuple[str, ...]) -> DataFrame:
    """Catalog pairs whose rating is in ``selected``; the empty selection keeps nothing."""
    return ratings.where(F.col("rating").isin(list(selected))) if selected else ratings.where(F.lit(False))


def rank_by_achievement(offers: DataFrame, dim: str, k: int, ascending: bool = False) -> DataFrame:
    """The ``k`` values of ``dim`` with the highest (or lowest) mean stored achievement, with
    their redemptions; ties go to the value that sorts first, NULL means last."""
    per = (offers.where(F.col(dim).isNotNull()).groupBy(dim)
           .agg(F.avg("achievement_rate").alias("mean_achievement"), sum0("redeemed").alias("redemptions")))
    first = F.col("mean_achievement").asc_nulls_last() if ascending else F.col("mean_achievement").desc_nulls_last()
    order = [first, F.col(dim).asc()]
    return _numbered(per.orderBy(*order).limit(k), order)
