"""Dashboard refresh and ROI enrichment jobs that store their tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.functions.dates import period_start
from offerscope.functions.numeric import pct
from offerscope.functions.text import display_label
from offerscope.operators import kpis, roi, slicer_panels
from offerscope.operators.filters import filter_dates, slice_offers
from offerscope.plans.storage import output_path, write_table
from offerscope.sources.tables import read_offer_history

CUBE_KEYS = ["send_date", "offer_type", "region", "duration_type", "customer_journey", "segment", "band_order"]


def effectiveness_cube(selection: DataFrame) -> DataFrame:
    """Flag sums per day and slicer combination: every table of the effectiveness tab except
    the distinct-customer KPI can be rolled up from it, so the offers are scanned once for all
    of them. Its size is bounded by days × dimension combinations, not by offer volume."""
    banded = kpis.with_reward_band(selection).withColumn("send_date", F.to_date("send_ts"))
    return banded.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("offers"), F.sum("opened").alias("opened"),
        F.sum("activated").alias("activated"), F.sum("redeemed").alias("redeemed"))


def _funnel(cube: DataFrame) -> DataFrame:
    agg = cube.agg(F.sum("offers").alias("sent"), F.coalesce(F.sum("opened"), F.lit(0)).alias("opened"),
                   F.coalesce(F.sum("activated"), F.lit(0)).alias("activated"),
                   F.coalesce(F.sum("redeemed"), F.lit(0)).alias("redeemed"))
    stages = [("Sent", 1, "sent"), ("Opened", 2, "opened"), ("Activated", 3, "activated"), ("Redeemed", 4, "redeemed")]
    rows = F.array(*[F.struct(F.lit(n).alias("stage"), F.lit(o).alias("stage_order"),
                              F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("count"),
                              F.bround(pct(c, "sent"), 1).alias("pct_of_sent")) for n, o, c in stages])
    return agg.select(F.inline(rows))


def _trend(cube: DataFrame, grain: str) -> DataFrame:
    dated = cube.where(F.col("send_date").isNotNull())
    agg = dated.groupBy(period_start("send_date", grain).alias("p")).agg(
        F.sum("offers").alias("offers"), F.coalesce(F.sum("activated"), F.lit(0)).alias("activated"),
        F.coalesce(F.sum("redeemed"), F.lit(0)).alias("redeemed"))
    bounds = agg.agg(F.min("p").alias("lo"), F.max("p").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr(f"interval 1 {grain}"))).alias("p"))
    label = F.date_add("p", 6) if grain == "week" else F.last_day("p")
    out = spine.join(agg, "p", "left").select(
        label.alias("week_end" if grain == "week" else "month_end"),
        F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers"),
        F.coalesce("activated", F.lit(0)).cast("bigint").alias("activated"),
        F.coalesce("redeemed", F.lit(0)).cast("bigint").alias("redeemed"))
    out = out.withColumns({"activation_rate": pct("activated", "offers"), "redemption_rate": pct("redeemed", "offers")})
    return out.withColumn("drop_off", F.col("activation_rate") - F.col("redemption_rate"))


def _bands(cube: DataFrame) -> DataFrame:
    per = cube.where(F.col("band_order").isNotNull()).groupBy("band_order").agg(
        F.sum("offers").alias("offers"), F.coalesce(F.sum("redeemed"), F.lit(0)).alias("redeemed"))
    spark = cube.sparkSession
    bands = spark.createDataFrame([(name, idx) for name, idx, _, _ in kpis.REWARD_BANDS], "band string, band_order int")
    out = bands.join(per, "band_order", "left").select(
        "band", "band_order", F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers"),
        F.coalesce("redeemed", F.lit(0)).cast("bigint").alias("redeemed"))
    return out.withColumn("rate", pct("redeemed", "offers"))


def _breakdowns(cube: DataFrame) -> DataFrame:
    keys = ["offer_type", "region", "duration_type", "customer_journey", "segment"]
    sets = [["offer_type"], ["region"], ["duration_type"], ["customer_journey"], ["segment", "offer_type"]]
    agg = cube.groupingSets(sets, *keys).agg(
        F.sum("offers").alias("offers"), F.coalesce(F.sum("redeemed"), F.lit(0)).alias("redeemed"),
        *[F.grouping(k).alias(f"g_{k}") for k in keys])
    dimension = (F.when(F.col("g_segment") == 0, F.lit("segment_offer_type"))
                 .when(F.col("g_offer_type") == 0, F.lit("offer_type")).when(F.col("g_region") == 0, F.lit("region"))
                 .when(F.col("g_duration_type") == 0, F.lit("duration_type")).otherwise(F.lit("customer_journey")))
    value = (F.when(F.col("g_segment") == 0, F.col("segment")).when(F.col("g_offer_type") == 0, F.col("offer_type"))
             .when(F.col("g_region") == 0, F.col("region")).when(F.col("g_duration_type") == 0, F.col("duration_type"))
             .otherwise(F.col("customer_journey")))
    out = agg.select(dimension.alias("dimension"), value.alias("value"),
                     F.when(F.col("g_segment") == 0, F.col("offer_type")).alias("value2"), "offers", "redeemed")
    out = out.where(F.col("value").isNotNull() & ((F.col("dimension") != "segment_offer_type") | F.col("value2").isNotNull()))
    return out.select("dimension", "value", display_label("value").alias("label"), "value2",
                      F.col("offers").cast("bigint").alias("offers"), F.col("redeemed").cast("bigint").alias("redeemed"),
                      pct("redeemed", "offers").alias("rate"))


def effectiveness_dashboard(spark: SparkSession, root: str, start: dt.date | str | None = None,
                            end: dt.date | str | None = None, **filters: str | None) -> DataFrame:
    """Refresh the effectiveness tab for a send-date window and slice.

    Stores the funnel, weekly and monthly rate trends, reward-band and per-dimension
    breakdowns of the selection (all rolled up from one stored cube) and returns the
    headline KPI row.
    """
    selection = slice_offers(filter_dates(read_offer_history(spark, root), start, end), **filters)

    def path(table: str) -> str:
        return output_path(spark, "effectiveness_dashboard", root, table, start=start, end=end, **filters)

    cube = write_table(effectiveness_cube(selection), path("cube"))
    write_table(_funnel(cube), path("funnel"))
    write_table(_trend(cube, "week"), path("weekly_rate_trend"))
    write_table(_trend(cube, "month"), path("monthly_rate_trend"))
    write_table(_bands(cube), path("reward_bands"))
    write_table(_breakdowns(cube), path("breakdowns"))
    return kpis.kpi_summary(selection)


def effectiveness_tab_by_slicer(spark: SparkSession, root: str, start: dt.date | str | None = None,
                                end: dt.date | str | None = None, **filters: str | None) -> DataFrame:
    """Refresh the tab's value, forecast, visit, subcategory and ranking panels for every slicer choice.

    Stores one table that holds all panels of all choices, so that a click on a slicer is a lookup.
    """
    selection = slice_offers(filter_dates(read_offer_history(spark, root), start, end), **filters)

    def path(table: str) -> str:
        return output_path(spark, "effectiveness_tab_by_slicer", root, table, start=start, end=end, **filters)

    cells = write_table(slicer_panels.offer_cells(selection), path("cells"))
    return write_table(slicer_panels.all_panels(cells).repartition("slicer", "choice"), path("panels"))


def roi_enrichment_run(spark: SparkSession, root: str) -> DataFrame:
    """Store every offer row with its group's ROI measures, partitioned by send month, and
    return each row's send_id and measures from the stored table."""
    enriched = roi.enrich_with_roi(read_offer_history(spark, root)).withColumn(
        "send_month", F.date_format("send_ts", "yyyy-MM"))
    stored = write_table(enriched.hint("rebalance", F.col("send_month")), output_path(spark, "roi_enrichment", root, "enriched_history"), ["send_month"])
    return stored.select("send_id", "base_achievement", "base_incremental_revenue", "base_roi")
