"""Headline KPIs and other single-pass summaries of the offer history.

Each summary is one global aggregate (partial aggregation per partition, one final row),
reshaped into report rows with ``inline`` where the report is long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.functions.dates import elapsed_days
from offerscope.functions.numeric import pct, round_even, sum0, sum0_double

SLICER_DIMENSIONS = ("offer_type", "region", "subcategory", "segment", "loyalty_tier",
                     "customer_journey", "duration_type")

# Reward value bands in dollars: label, order, lower bound (inclusive only for the first), upper bound.
REWARD_BANDS = (("$0-1", 1, 0.0, 1.0), ("$1-2", 2, 1.0, 2.0), ("$2-3", 3, 2.0, 3.0),
                ("$3-4", 4, 3.0, 4.0), ("$4+", 5, 4.0, None))

# Default planning factors: the midpoints of the ranges the planners use.
DEFAULT_FACTORS = {
    "promo_sales": 12.5,
    "baseline_impact": 0.85,
    "cannibalization": 0.10,
    "distribution_impact": 0.125,
    "channel_impact": 0.065,
    "markdown": 0.10,
    "forecast_sales_uplift": 0.15,
    "forecast_profit_uplift": 0.15,
    "forecast_volume_uplift": 0.5,
}


def kpi_summary(offers: DataFrame) -> DataFrame:
    """The eight headline KPIs of the effectiveness tab, one row.

    Rates are means of the flags times 100; ``visit_rate`` divides summed visits by distinct
    customers (0 with none); ``avg_days_to_redeem`` averages whole days from offer start to
    redemption over redeemed rows with both times.
    """
    days = F.when(F.col("redeemed") == 1, elapsed_days("start_ts", "redeem_ts"))
    agg = offers.agg(
        F.count(F.lit(1)).alias("offers_sent"),
        sum0("activated").alias("offers_activated"),
        sum0("redeemed").alias("offers_redeemed"),
        (F.avg("activated") * 100.0).alias("activation_rate"),
        (F.avg("redeemed") * 100.0).alias("redemption_rate"),
        F.sum("visited").alias("_visits"),
        F.count_distinct("customer_id").alias("_customers"),
        F.avg(days).alias("avg_days_to_redeem"),
        sum0_double("incremental_revenue").alias("incremental_revenue"),
    )
    visit_rate = F.when(F.col("_customers") > 0,
                        F.coalesce(pct("_visits", "_customers"), F.lit(0.0))).otherwise(F.lit(0.0))
    return agg.select("offers_sent", "offers_activated", "offers_redeemed", "activation_rate",
                      "redemption_rate", visit_rate.alias("visit_rate"),
                      F.col("avg_days_to_redeem").cast("double").alias("avg_days_to_redeem"),
                      "incremental_revenue")


def funnel(offers: DataFrame) -> DataFrame:
    """Sent, Opened, Activated, Redeemed counts with each as % of sent (one decimal, half even)."""
    agg = offers.agg(F.count(F.lit(1)).alias("sent"), sum0("opened").alias("opened"),
                     sum0("activated").alias("activated"), sum0("redeemed").alias("redeemed"))
    stages = [("Sent", 1, "sent"), ("Opened", 2, "opened"), ("Activated", 3, "activated"), ("Redeemed", 4, "redeemed")]
    rows = F.array(*[F.struct(F.lit(name).alias("stage"), F.lit(order).alias("stage_order"),
                              F.col(col).cast("bigint").alias("count"),
                              round_even(pct(col, "sent"), 1).alias("pct_of_sent"))
                     for name, order, col in stages])
    return agg.select(F.inline(rows))


def reward_utilization(offers: DataFrame) -> DataFrame:
    """Share of offered reward value that was redeemed; 0 unless the total is positive."""
    agg = offers.agg(sum0_double("reward_usd").alias("total_reward"),
                     sum0_double(F.when(F.col("redeemed") == 1, F.col("reward_usd"))).alias("utilized_reward"))
    util = F.when(F.col("total_reward") > 0, pct("utilized_reward", "total_reward")).otherwise(F.lit(0.0))
    return agg.select("total_reward", "utilized_reward", util.alias("utilization_pct"))


def value_parts(factors: dict[str, float] | None = None) -> list[tuple[str, Column]]:
    """The five components of an offer's promotional value, by name."""
    f = {**DEFAULT_FACTORS, **(factors or {})}
    promo = F.col("reward_usd") * F.lit(f["promo_sales"])
    base = promo - F.col("incremental_revenue")
    return [
        ("baseline_impact", base * F.lit(f["baseline_impact"])),
        ("promo_lift", F.col("incremental_revenue")),
        ("cannibalization", -promo * F.lit(f["cannibalization"])),
        ("distribution_impact", promo * F.lit(f["distribution_impact"])),
        ("channel_impact", promo * F.lit(f["channel_impact"])),
    ]


def value_decomposition(offers: DataFrame, factors: dict[str, float] | None = None) -> DataFrame:
    """Promotional value split into five components, summed over all rows."""
    parts = value_parts(factors)
    agg = offers.agg(*[sum0_double(expr).alias(name) for name, expr in parts])
    return agg.select(F.inline(F.array(*[F.struct(F.lit(name).alias("component"), F.col(name).alias("value"))
                                         for name, _ in parts])))


def date_bounds(offers: DataFrame, ts: str = "send_ts") -> DataFrame:
    """Earliest and latest send date, one row (both NULL with no dated rows)."""
    return offers.agg(F.min(F.to_date(ts)).alias("first_send_date"), F.max(F.to_date(ts)).alias("last_send_date"))


def dimension_values(offers: DataFrame, dims: tuple[str, ...] = SLICER_DIMENSIONS) -> DataFrame:
    """Distinct non-NULL values of each slicer dimension, exactly as stored."""
    long = offers.select(F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                                           for d in dims])))
    return long.where(F.col("value").isNotNull()).distinct()


def offer_catalog(offers: DataFrame) -> DataFrame:
    """Distinct (offer_title, subcategory) pairs; NULL is a value of its own."""
    return offers.select("offer_title", "subcategory").distinct()


def with_reward_band(offers: DataFrame) -> DataFrame:
    """Adds ``band`` and ``band_order``; negative or NULL rewards get NULL."""
    r = F.col("reward_usd")
    label = F.when((r >= 0) & (r <= 1), F.lit("$0-1"))
    order = F.when((r >= 0) & (r <= 1), F.lit(1))
    for name, idx, low, high in REWARD_BANDS[1:]:
        cond = (r > low) if high is None else ((r > low) & (r <= high))
        label = label.when(cond, F.lit(name))
        order = order.when(cond, F.lit(idx))
    return offers.withColumns({"band": label, "band_order": order})


def reward_band_performance(offers: DataFrame) -> DataFrame:
    """Offers, redemptions and rate for all five reward bands, empty bands included."""
    r = F.col("reward_usd")
    conds = []
    for name, idx, low, high in REWARD_BANDS:
        if idx == 1:
            cond = (r >= low) & (r <= high)
        elif high is None:
            cond = r > low
        else:
            cond = (r > low) & (r <= high)
        conds.append((name, idx, cond))
    aggs = []
    for _, idx, cond in conds:
        aggs.append(F.count_if(cond).alias(f"n{idx}"))
        aggs.append(sum0(F.when(cond, F.col("redeemed"))).alias(f"r{idx}"))
    agg = offers.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("band"), F.lit(idx).alias("band_order"),
                              F.col(f"n{idx}").cast("bigint").alias("offers"),
                              F.col(f"r{idx}").cast("bigint").alias("redeemed"))
                     for name, idx, _ in conds])
    return agg.select(F.inline(rows)).withColumn("rate", pct("redeemed", "offers"))
