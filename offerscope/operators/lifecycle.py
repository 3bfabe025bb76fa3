"""Lifecycle migration and per-customer histories.

Monthly stages are aggregated first (one row per customer and month), so the window that
finds each customer's previous stage sees at most one row per active month, however many
offers a customer received.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerscope.functions.numeric import pct, sum0, sum0_double

# Transitions reported as monthly rates: (rate name, previous stage, current stage).
MIGRATIONS = (("new_acquisition", "Early_Life", "In-Life"),
              ("reactivation", "Lapsed", "In-Life"),
              ("lapsed", "In-Life", "Lapsed"))


def monthly_stages(offers: DataFrame) -> DataFrame:
    """(customer_id, month, stage): the journey of the customer's last offer in each month,
    last by ``(send_ts, send_id)``; rows with NULL send time or journey are ignored."""
    return (offers.where(F.col("send_ts").isNotNull() & F.col("customer_journey").isNotNull())
            .groupBy("customer_id", F.trunc(F.to_date("send_ts"), "month").alias("month"))
            .agg(F.max_by("customer_journey", F.struct("send_ts", "send_id")).alias("stage")))


def with_previous_stage(stages: DataFrame) -> DataFrame:
    """Adds ``prev_stage``: the stage of the customer's latest earlier month with offers."""
    w = Window.partitionBy("customer_id").orderBy("month")
    return stages.withColumn("prev_stage", F.lag("stage", 1).over(w))


def transition_matrix(stages: DataFrame) -> DataFrame:
    """Customers per (month, from_stage, to_stage); first-seen customers are not counted."""
    return (with_previous_stage(stages).where(F.col("prev_stage").isNotNull())
            .groupBy("month", F.col("prev_stage").alias("from_stage"), F.col("stage").alias("to_stage"))
            .agg(F.count(F.lit(1)).alias("customers")))


def migration_rates(stages: DataFrame) -> DataFrame:
    """Monthly new-acquisition, reactivation and lapse rates (% of the month's customers whose
    previous stage was the 'from' stage; NULL when there are none)."""
    prev = with_previous_stage(stages)
    aggs = []
    for name, src, dst in MIGRATIONS:
        aggs.append(F.count_if(F.col("prev_stage") == src).alias(f"_{name}_base"))
        aggs.append(F.count_if((F.col("prev_stage") == src) & (F.col("stage") == dst)).alias(f"_{name}_moved"))
    agg = prev.groupBy("month").agg(*aggs)
    return agg.select("month", *[pct(f"_{name}_moved", f"_{name}_base").alias(name) for name, _, _ in MIGRATIONS])


def migration_kpis(rates: DataFrame) -> DataFrame:
    """Unweighted mean of each monthly rate over months where it is defined."""
    return rates.agg(*[F.avg(name).alias(f"avg_{name}") for name, _, _ in MIGRATIONS])


def customer_response_profile(offers: DataFrame) -> DataFrame:
    """Per customer: volumes, redemptions, reward redeemed, first and last send, latest stage."""
    last_key = F.when(F.col("send_ts").isNotNull(), F.struct("send_ts", "send_id"))
    return offers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("offer_id").alias("distinct_offers"),
        sum0("redeemed").alias("redeemed"),
        F.avg("redeemed").alias("redemption_rate"),
        sum0_double(F.when(F.col("redeemed") == 1, F.col("reward_usd"))).alias("reward_redeemed"),
        F.min("send_ts").alias("first_send"),
        F.max("send_ts").alias("last_send"),
        F.max_by("customer_journey", last_key).alias("last_journey"),
    )


def customer_collision_summary(flagged: DataFrame) -> DataFrame:
    """Per customer: offers, colliding offers, and colliding offers redeemed together with an
    overlapping earlier redeemed offer."""
    return flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(F.col("collision")).alias("colliding"),
        F.count_if(F.col("collision") & F.col("collision_redeemed_together")).alias("double_redeemed"),
    )


def cohort_redemption(offers: DataFrame) -> DataFrame:
    """Redemption by acquisition cohort: customers whose first dated offer fell in
    ``cohort_month``, followed through every later month they received offers.

    Offers are first reduced to one row per customer and month, so the window that finds each
    customer's first month sees one row per active month.
    """
    monthly = (offers.where(F.col("send_ts").isNotNull())
               .groupBy("customer_id", F.trunc(F.to_date("send_ts"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("offers"), F.sum("redeemed").alias("redeemed")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = monthly.withColumn("cohort_month", first)
    agg = tagged.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("offers").alias("offers"),
        F.coalesce(F.sum("redeemed"), F.lit(0)).alias("redeemed"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    return agg.select("cohort_month", "month", months_since.alias("months_since_first"), "customers", "offers",
                      "redeemed", pct("redeemed", "offers").alias("redemption_rate"))


def offer_fatigue(offers: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Redemption rate by how many offers the customer was sent in the ``lookback_days``
    calendar days before the send date (same-day offers not counted).

    Per customer and send day the day's offer count is taken first; a window over each
    customer's active days (ranged on the day number) sums the previous days, and the counts
    are joined back on (customer, day). A customer with very many offers therefore never puts
    all of their rows into one window partition.
    """
    dated = offers.where(F.col("send_ts").isNotNull()).withColumn(
        "_day", F.datediff(F.to_date("send_ts"), F.lit("1970-01-01").cast("date")))
    per_day = dated.groupBy("customer_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(-lookback_days, -1)
    prior = per_day.select("customer_id", "_day", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("prior_offers"))
    joined = dated.join(prior, ["customer_id", "_day"])
    return joined.groupBy("prior_offers").agg(
        F.count(F.lit(1)).alias("offers"), F.coalesce(F.sum("redeemed"), F.lit(0)).alias("redeemed"),
        F.avg("redeemed").alias("redemption_rate"))


# A profile's own rate of lapsing counts as much as the overall rate once it rests on this many customers.
PRIOR_CUSTOMERS = 50


def lapse_risk(offers: DataFrame, as_of: dt.date | str | None = None, months: int = 12) -> DataFrame:
    """For every customer last seen 'In-Life': ``last_month`` and the probability that their next stage is 'Lapsed'.

    It is the share who lapsed among earlier customers with the same profile: whether they had lapsed before, and for how many
    months in a row they were 'In-Life'. Only what happened in the latest ``months`` months counts, since shares drift. Only
    offers sent before ``as_of`` are looked at. All figures come from whole counts, so equal input gives equal risks.
    """
    if as_of is not None:
        offers = offers.where(F.col("send_ts") < F.lit(str(as_of)).cast("timestamp_ntz"))
    history = Window.partitionBy("customer_id").orderBy("month")
    so_far = history.rowsBetween(Window.unboundedPreceding, 0)
    other = F.coalesce(F.max(F.when(F.col("stage") != "In-Life", F.col("n"))).over(so_far), F.lit(0))
    run = F.col("n") - other
    seen = monthly_stages(offers).withColumn("n", F.row_number().over(history)).withColumns({
        "returned": F.coalesce(F.max(F.col("stage") == "Lapsed").over(so_far), F.lit(False)),
        "run": F.when(run > 12, 4).when(run > 6, 3).when(run > 3, 2).when(run > 1, 1).otherwise(0),
        "next_stage": F.lead("stage").over(history), "next_month": F.lead("month").over(history)}).where("stage = 'In-Life'")
    profile = ["returned", "run"]
    moves = seen.where("next_stage is not null").groupBy(*profile, "next_month").agg(
        F.count("*").alias("n"), F.count_if(F.col("next_stage") == "Lapsed").alias("lapsed"))
    latest = F.max("next_month").over(Window.partitionBy())  # one row per profile and month
    recent = moves.withColumn("latest", latest).where(F.col("next_month") > F.add_months("latest", -months))
    rates = recent.groupBy(*profile).agg(F.sum("n").alias("alike"), F.sum("lapsed").alias("lapsed"))
    total = recent.agg(((F.coalesce(F.sum("lapsed"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("overall"))
    current = seen.where("next_stage is null").join(rates, profile, "left").crossJoin(total)  # a single row
    lapsed, alike = (F.coalesce(c, F.lit(0)) for c in ("lapsed", "alike"))
    risk = (lapsed + PRIOR_CUSTOMERS * F.col("overall")) / (alike + PRIOR_CUSTOMERS)
    return current.select("customer_id", F.col("month").alias("last_month"), risk.alias("lapse_risk"))
