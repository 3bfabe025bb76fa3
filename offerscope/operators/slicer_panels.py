"""The panels of the effectiveness tab for every choice of every slicer, as one long table.

The history is first reduced to cells: sums per offer code, title, week, month and combination of
slicer values. A cell then counts towards each selection that it belongs to, so the offers
themselves are read once and are never multiplied.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.functions.dates import period_start
from offerscope.functions.numeric import pct, sum0, sum0_double
from offerscope.operators import kpis, trends
from offerscope.operators.filters import SLICE_DIMENSIONS

SELECTION = ["slicer", "choice"]
# Cells that one task multiplies by the selections they belong to.
TASK_CELLS = 250_000


def offer_cells(offers: DataFrame) -> DataFrame:
    """Sums of the dated ``offers`` from which every panel of every selection can be put together."""
    return offers.where(F.col("send_ts").isNotNull()).groupBy(
        *SLICE_DIMENSIONS, "offer_id", "offer_title",
        period_start("send_ts", "week").alias("week_start"), F.date_format("send_ts", "yyyy-MM").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("offers"), F.sum("redeemed").alias("redeemed"), F.sum("visited").alias("visits"),
        F.sum("achievement_rate").alias("achievement"), *[F.sum(part).alias(name) for name, part in kpis.value_parts()])


def by_selection(cells: DataFrame) -> DataFrame:
    """Each cell once for all offers together and once for each slicer in which it has a value."""
    everything = F.struct(F.lit("All").alias("slicer"), F.lit("All").alias("choice"))
    choices = [F.struct(F.lit(name).alias("slicer"), F.col(name).alias("choice")) for name in SLICE_DIMENSIONS]
    return cells.select(F.inline(F.array(everything, *choices)), "*").where(F.col("choice").isNotNull())


def _long(panel: DataFrame, name: str, item: str | Column, measures: list[str]) -> DataFrame:
    """One row per item and measure of a panel with a column for each measure."""
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    key = F.col(item) if isinstance(item, str) else item
    return panel.select(*SELECTION, F.lit(name).alias("panel"), key.cast("string").alias("item"), F.inline(values))


def _value(cells: DataFrame) -> DataFrame:
    names = [name for name, _ in kpis.value_parts()]
    # An empty history still has its five components, all 0.
    nothing = cells.sparkSession.range(1).select(F.lit("All").alias("slicer"), F.lit("All").alias("choice"),
                                                 *[F.lit(0.0).alias(name) for name in names])
    sums = cells.select(*SELECTION, *names).unionByName(nothing).groupBy(*SELECTION).agg(*[sum0_double(n).alias(n) for n in names])
    parts = F.array(*[F.struct(F.lit(n).alias("item"), F.lit("value").alias("measure"), F.col(n).alias("value")) for n in names])
    return sums.select(*SELECTION, F.lit("value_decomposition").alias("panel"), F.inline(parts))


def _forecast(cells: DataFrame) -> DataFrame:
    months = cells.groupBy(*SELECTION, "month").agg(sum0_double("promo_lift").alias("actual"))
    out = months.withColumn("forecast", trends.default_forecast(*SELECTION)).withColumn("index_pct", trends.index_against_forecast())
    return _long(out, "monthly_vs_forecast", "month", ["actual", "forecast", "index_pct"])


def _visits(cells: DataFrame) -> DataFrame:
    weeks = cells.groupBy(*SELECTION, "week_start").agg(
        sum0("visits").alias("visits"), F.count_distinct("offer_id").alias("distinct_offers"), sum0("redeemed").alias("redeemed"))
    out = weeks.withColumns({"visit_rate": pct("visits", "distinct_offers"), "achievement_rate": pct("redeemed", "distinct_offers")})
    return _long(out, "weekly_visit_trend", F.date_format("week_start", "yyyy-MM-dd"),
                 ["visits", "distinct_offers", "redeemed", "visit_rate", "achievement_rate"])


def _subcategories(offers: DataFrame) -> DataFrame:
    per = offers.withColumn("item", F.col("subcategory")).where(F.col("item").isNotNull()).groupBy(*SELECTION, "item").agg(
        sum0_double("achievement").alias("achievement_sum"), F.count_distinct("offer_id").alias("distinct_offers"))
    return _long(per.withColumn("achievement_pct", pct("achievement_sum", "distinct_offers")), "subcategory_achievement", "item",
                 ["achievement_sum", "distinct_offers", "achievement_pct"])


def _rankings(cells: DataFrame, k: int) -> list[DataFrame]:
    titles = cells.where(F.col("offer_title").isNotNull()).groupBy(*SELECTION, "offer_title").agg(
        F.sum("offers").alias("offers"), sum0("redeemed").alias("redeemed"))
    titles = titles.withColumn("achievement_pct", pct("redeemed", "offers"))
    out = []
    for name, first in (("top_offers", F.desc("achievement_pct")), ("bottom_offers", F.asc("achievement_pct"))):
        # Comparing the rank with k lets Spark keep k titles per selection in each task before the shuffle.
        ranked = titles.withColumn("rank", F.row_number().over(Window.partitionBy(*SELECTION).orderBy(first, "offer_title")))
        out.append(_long(ranked.where(F.col("rank") <= k), name, "offer_title", ["rank", "offers", "achievement_pct"]))
    return out


def all_panels(cells: DataFrame, k: int = 10) -> DataFrame:
    """All panels of all selections: (``slicer``, ``choice``, ``panel``, ``item``, ``measure``, ``value``).

    ``cells`` comes from :func:`offer_cells`. The selection of all offers is ``All``, ``All``; the others
    are a slicer column and one of its values as stored. ``k`` is the length of the two rankings.
    """
    selected = by_selection(cells)
    # An offer's cells come together before they are multiplied, so its sums need no further shuffle.
    by_offer = by_selection(cells.repartition(math.ceil(cells.count() / TASK_CELLS) or 1, "offer_id"))
    panels = [_value(selected), _forecast(selected), _visits(by_offer), _subcategories(by_offer), *_rankings(by_offer, k)]
    return reduce(DataFrame.unionByName, panels)
