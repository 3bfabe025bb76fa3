"""Customers reached in any span of days, from a small table of daily reach.

Per slice and day the table counts customers by the next day on which they get an offer of the slice. In a span of
days a customer is counted on the last day that they are active in it: the one whose next day lies beyond. So the
exact number of different customers is a plain sum, however the span is chosen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerscope.operators.kpis import SLICER_DIMENSIONS

SLICE = ["slicer", "choice"]


def daily_reach(offers: DataFrame) -> DataFrame:
    """Offers and customers per ``slicer``, ``choice``, ``date`` and ``next_date``; NULL after a customer's last day.

    The slices are all offers ('All'), and each value of each slicer dimension. Its size depends on days, not on
    offers: customers are reduced to one row per active day first, the shared guest card as well.
    """
    slices = F.array(F.struct(F.lit("All").alias("slicer"), F.lit("All").alias("choice")),
                     *[F.struct(F.lit(d).alias("slicer"), F.col(d).alias("choice")) for d in SLICER_DIMENSIONS])
    dated = offers.where("send_ts is not null").select("customer_id", F.to_date("send_ts").alias("date"), F.inline(slices)).where("choice is not null")
    active = dated.groupBy(*SLICE, "customer_id", "date").agg(F.count("*").alias("offers"))
    following = F.lead("date").over(Window.partitionBy(*SLICE, "customer_id").orderBy("date"))
    return active.withColumn("next_date", following).groupBy(*SLICE, "date", "next_date").agg(
        F.sum("offers").alias("offers"), F.count("*").alias("customers"))


def reach_between(daily: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """``offers`` and ``customers`` of every slice with offers from ``start`` to ``end``, both included."""
    first, last = (F.lit(str(d)).cast("date") for d in (start, end))
    final = F.col("next_date").isNull() | (F.col("next_date") > last)
    return daily.where(F.col("date").between(first, last)).groupBy(*SLICE).agg(
        F.sum("offers").alias("offers"), F.coalesce(F.sum(F.when(final, F.col("customers"))), F.lit(0)).alias("customers"))


def rolling_reach(daily: DataFrame, spans: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """``offers`` and ``customers`` of the last ``days`` days, for each span and each date on which the slice has offers.

    A day's offers enter the running totals on that day and leave them after ``days`` days; its customers leave earlier
    if they are active again, as they are then counted anew.
    """
    days = F.explode(F.lit(list(spans)))
    rows = daily.select("*", days.alias("days")).withColumn("out", F.date_add("date", F.col("days")))
    none = F.lit(0).cast("long")

    def step(date: str, offers, customers, active: bool):
        return F.struct(F.expr(date).alias("at"), offers.alias("offers"), customers.alias("customers"), F.lit(active).alias("active"))

    steps = F.array(step("date", F.col("offers"), F.col("customers"), True), step("out", -F.col("offers"), none, False),
                    step("least(out, next_date)", none, -F.col("customers"), False))
    changes = rows.select(*SLICE, "days", F.inline(steps)).groupBy(*SLICE, "days", "at").agg(
        F.sum("offers").alias("offers"), F.sum("customers").alias("customers"), F.max("active").alias("active"))
    so_far = Window.partitionBy(*SLICE, "days").orderBy("at")
    return changes.select(*SLICE, F.col("at").alias("date"), "days", F.sum("offers").over(so_far).alias("offers"),
                          F.sum("customers").over(so_far).alias("customers"), "active").where("active").drop("active")
