"""The headline KPIs as short texts, the way a dashboard's tiles show them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.functions.dates import period_label
from offerscope.functions.text import compact_count, signed_pct, thousands
from offerscope.operators.kpis import kpi_summary
from offerscope.operators.trends import monthly_vs_forecast


def headline_tiles(offers: DataFrame) -> DataFrame:
    """One row per tile: its ``position``, ``tile`` name and ``text``; NULL where there is nothing to show.

    The last tile compares the latest month's revenue with its forecast.
    """
    latest = monthly_vs_forecast(offers).agg(F.max_by("index_pct", "month").alias("index_pct"), F.to_date(F.max("month"), "yyyy-MM").alias("month"))
    both = kpi_summary(offers).crossJoin(latest)  # a single row each

    def percent(name: str):
        return F.concat(F.format_string("%.1f", F.bround(name, 1)), F.lit("%"))

    tiles = [("Offers sent", compact_count("offers_sent")), ("Offers activated", compact_count("offers_activated")),
             ("Offers redeemed", compact_count("offers_redeemed")), ("Activation rate", F.when(F.col("activation_rate").isNotNull(), percent("activation_rate"))),
             ("Redemption rate", F.when(F.col("redemption_rate").isNotNull(), percent("redemption_rate"))),
             ("Incremental revenue", F.concat(F.lit("$"), thousands("incremental_revenue"))),
             ("Revenue against forecast", F.concat(signed_pct("index_pct"), F.lit(" in "), period_label("month", "month_name")))]
    return both.select(F.inline(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("tile"), text.alias("text"))
                                          for i, (name, text) in enumerate(tiles)])))
