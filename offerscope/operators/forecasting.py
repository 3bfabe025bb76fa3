"""Monthly revenue forecasts per subcategory, each made only from earlier months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Least weight of the newest month in the level that a series carries forward: 1 repeats the last month, 0 is the
# mean of all months so far.
WEIGHTS = (1.0, 0.5, 0.25, 0.1, 0.0)
# How much smaller than repeating the last month the errors of another weight must have been for it to be used.
ADVANTAGE = 0.95


def monthly_series(offers: DataFrame) -> DataFrame:
    """Per subcategory: all ``months`` of the history and one more, and ``actuals``, the revenue of all but the last.

    Sums are taken in decimals, so they do not depend on the order of the rows.
    """
    month = F.trunc(F.to_date("send_ts"), "month")
    totals = offers.where(F.col("send_ts").isNotNull() & F.col("subcategory").isNotNull()).groupBy("subcategory", month.alias("month")).agg(
        F.sum(F.col("incremental_revenue").cast("decimal(38,10)")).cast("double").alias("total"))
    per = totals.groupBy("subcategory").agg(F.min("month").alias("lo"), F.max("month").alias("hi"),
                                            F.map_from_entries(F.collect_list(F.struct("month", "total"))).alias("totals"))
    everywhere = Window.partitionBy()  # one row per subcategory
    months = F.sequence(F.min("lo").over(everywhere), F.add_months(F.max("hi").over(everywhere), 1), F.expr("interval 1 month"))
    known = F.transform(F.slice("months", 1, F.size("months") - 1), lambda m: F.coalesce(F.try_element_at("totals", m), F.lit(0.0)))
    return per.withColumn("months", months).select("subcategory", "months", known.alias("actuals"))


def carried_levels(actuals: Column) -> Column:
    """For each month, the levels carried into it, one per weight; NULL for the first month.

    A month moves a level toward its own revenue by the weight, but by no less than its share of the months so far.
    """
    none = F.lit(None).cast("array<double>")

    def month(state: Column, actual: Column) -> Column:
        weight = F.transform(F.lit(list(WEIGHTS)), lambda w: F.greatest(w, F.lit(1.0) / F.size(state["levels"])))
        last = F.element_at(state["levels"], -1)
        new = F.transform(weight, lambda w, i: w * actual + F.coalesce((1 - w) * last[i], F.lit(0.0)))
        return F.struct(F.concat(state["levels"], F.array(new)).alias("levels"))

    return F.aggregate(actuals, F.struct(F.array(none).alias("levels")), month)["levels"]


def revenue_forecast(offers: DataFrame, given: DataFrame | None = None) -> DataFrame:
    """``subcategory``, ``month``, ``actual``, ``forecast`` and ``index_pct`` for each month of the history and the next.

    Each month uses the weight whose forecasts had the smallest total error over all subcategories in the months before
    it, unless repeating the last month did about as well. ``given`` (``subcategory``, ``month``, ``forecast``)
    replaces forecasts where it has one.
    """
    levels = monthly_series(offers).withColumn("levels", carried_levels(F.col("actuals")))
    rows = levels.select("subcategory", F.inline(F.arrays_zip("months", "actuals", "levels"))).withColumnRenamed("months", "month")
    errors = [F.sum(F.abs(F.col("actuals") - F.col("levels")[i]).cast("decimal(38,6)")) for i in range(len(WEIGHTS))]
    monthly = rows.groupBy("month").agg(*[e.alias(f"e{i}") for i, e in enumerate(errors)])
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # one row per month
    so_far = [F.sum(f"e{i}").over(before).cast("double") for i in range(len(WEIGHTS))]
    ranked = F.array_min(F.array(*[F.struct((e if i == 0 else e / ADVANTAGE).alias("error"), F.lit(i).alias("i")) for i, e in enumerate(so_far)]))
    chosen = monthly.select("month", F.when(so_far[0].isNotNull(), ranked["i"]).otherwise(0).alias("i"))
    learned = rows.join(chosen, "month").select(
        "subcategory", F.date_format("month", "yyyy-MM").alias("month"), F.col("actuals").alias("actual"), F.col("levels")[F.col("i")].alias("forecast"))
    if given is not None:
        supplied = given.select("subcategory", "month", F.col("forecast").cast("double").alias("given"))
        learned = learned.join(supplied, ["subcategory", "month"], "left").withColumn("forecast", F.coalesce("given", "forecast"))
    return learned.select("subcategory", "month", "actual", "forecast",
                          ((F.try_divide("actual", "forecast") - 1.0) * 100.0).alias("index_pct"))
