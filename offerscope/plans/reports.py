"""Campaign-effectiveness reports over a folder of tables.

Every function reads ``offer_history`` from the folder ``root``, or a CSV export if ``root`` names
one (``offers.csv``), and returns the report lazily; the report columns are listed in each
operator's docstring. ``selection`` narrows any report as the slicers of a dashboard do: ``start``
and ``end`` bound the send date (both included), and ``region="North"`` and the other dimensions of
``slice_offers`` keep rows with that value. ``multi_line=True`` reads a CSV export whose quoted titles
hold line breaks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.operators import adhoc, breakdowns, drivers, enrich, kpis, rankings, responses, roi, tiles, trends
from offerscope.operators.adhoc import Measure, QuerySpec
from offerscope.operators.filters import filter_dates, slice_offers
from offerscope.sources.csv import read_offers
from offerscope.sources.tables import read_offer_history


def _offers(spark: SparkSession, root: str, start: str | dt.date | None = None, end: str | dt.date | None = None,
            multi_line: bool = False, **filters: str | None) -> DataFrame:
    export = root.endswith((".csv", ".csv.gz"))
    offers = read_offers(spark, root, multi_line=multi_line) if export else read_offer_history(spark, root)
    if start is not None or end is not None:
        offers = filter_dates(offers, start, end)
    return slice_offers(offers, **filters)


def tier_achievement(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.tier_achievement(_offers(spark, root, **selection))


def region_achievement(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.region_achievement(_offers(spark, root, **selection))


def top_subcategories_by_achievement(spark: SparkSession, root: str, k: int = 10, **selection) -> DataFrame:
    return rankings.top_subcategories_by_achievement(_offers(spark, root, **selection), k)


def title_achievement_extremes(spark: SparkSession, root: str, k: int = 5, **selection) -> DataFrame:
    return rankings.title_achievement_extremes(_offers(spark, root, **selection), k)


def daily_activity_trend(spark: SparkSession, root: str, **selection) -> DataFrame:
    return trends.daily_activity_trend(_offers(spark, root, **selection))


def redeemer_journey_mix(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.redeemer_journey_mix(_offers(spark, root, **selection))


def top_offers(spark: SparkSession, root: str, k: int = 10, **selection) -> DataFrame:
    return rankings.top_offers(_offers(spark, root, **selection), k)


def bottom_offers(spark: SparkSession, root: str, k: int = 10, **selection) -> DataFrame:
    return rankings.bottom_offers(_offers(spark, root, **selection), k)


def offer_ratings(spark: SparkSession, root: str, **selection) -> DataFrame:
    return rankings.offer_ratings(_offers(spark, root, **selection))


def rating_distribution(spark: SparkSession, root: str,
                        selected: tuple[str, ...] = rankings.RATING_NAMES, **selection) -> DataFrame:
    return rankings.rating_distribution(rankings.offer_ratings(_offers(spark, root, **selection)), selected)


def offer_roi(spark: SparkSession, root: str, **selection) -> DataFrame:
    return roi.offer_roi(_offers(spark, root, **selection)).drop("rows")


def response_fields(spark: SparkSession, root: str, **selection) -> DataFrame:
    return enrich.with_response_fields(_offers(spark, root, **selection)).select(*enrich.RESPONSE_FIELD_COLUMNS)


def promo_economics(spark: SparkSession, root: str, factors: dict[str, float] | None = None, **selection) -> DataFrame:
    return enrich.with_promo_economics(_offers(spark, root, **selection), factors).select(*enrich.PROMO_ECONOMICS_COLUMNS)


def redemption_share_by_subcategory(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.redemption_share_by_subcategory(_offers(spark, root, **selection))


def visit_activation_by_offer_type(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.visit_activation_by_offer_type(_offers(spark, root, **selection))


def best_segments_by_roi(spark: SparkSession, root: str, offer_type: str | None = None, **selection) -> DataFrame:
    return roi.best_segments_by_roi(_offers(spark, root, **selection), offer_type)


def weekly_achievement_for_subcategory(spark: SparkSession, root: str, subcategory: str | None = None, **selection) -> DataFrame:
    """Weekly mean redemption of one subcategory; by default the subcategory that sorts first."""
    offers = _offers(spark, root, **selection)
    if subcategory is None:
        first = offers.agg(F.min("subcategory").alias("_pick"))
        chosen = offers.join(F.broadcast(first), F.col("subcategory") == F.col("_pick")).drop("_pick")
    else:
        chosen = offers.where(F.col("subcategory") == F.lit(subcategory))
    return trends.weekly_achievement(chosen)


def best_offer_duration(spark: SparkSession, root: str, **selection) -> DataFrame:
    return rankings.best_offer_duration(_offers(spark, root, **selection))


def uplift_waterfall_for_segment(spark: SparkSession, root: str, segment: str | None = None, **selection) -> DataFrame:
    """Incremental revenue waterfall for one segment; by default the segment that sorts first."""
    offers = _offers(spark, root, **selection)
    if segment is None:
        first = offers.agg(F.min("segment").alias("_pick"))
        chosen = offers.join(F.broadcast(first), F.col("segment") == F.col("_pick")).drop("_pick")
    else:
        chosen = offers.where(F.col("segment") == F.lit(segment))
    return adhoc.uplift_waterfall(chosen)


# The question answered by default: mean ROI by segment, best first.
DEFAULT_ADHOC_SPEC = QuerySpec(x="segment", measures=(Measure("mean_roi", "mean", "roi"),
                                                       Measure("offers", "count", "send_id")),
                               order_by="mean_roi", descending=True)


def adhoc_query_spec(spark: SparkSession, root: str, spec: QuerySpec = DEFAULT_ADHOC_SPEC, **selection) -> DataFrame:
    return adhoc.run_query(roi.enrich_with_roi(_offers(spark, root, **selection)), spec)


def performance_by_offer_type(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.performance_by(_offers(spark, root, **selection), "offer_type")


def performance_by_region(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.performance_by(_offers(spark, root, **selection), "region")


def performance_by_duration(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.performance_by(_offers(spark, root, **selection), "duration_type")


def performance_by_journey(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.performance_by(_offers(spark, root, **selection), "customer_journey")


def segment_offer_matrix(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.segment_offer_matrix(_offers(spark, root, **selection))


def all_dimension_breakdowns(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.all_dimension_breakdowns(_offers(spark, root, **selection))


def subcategory_achievement(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.subcategory_achievement(_offers(spark, root, **selection))


def frequency_reach(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.frequency_reach(_offers(spark, root, **selection))


def approx_frequency_reach(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.approx_frequency_reach(_offers(spark, root, **selection))


def approx_cell_customers(spark: SparkSession, root: str, **selection) -> DataFrame:
    return breakdowns.approx_cell_customers(_offers(spark, root, **selection))


def offer_summary(spark: SparkSession, root: str, **selection) -> DataFrame:
    return rankings.offer_summary(_offers(spark, root, **selection))


def offer_date_bounds(spark: SparkSession, root: str, **selection) -> DataFrame:
    return kpis.date_bounds(_offers(spark, root, **selection))


def dimension_values(spark: SparkSession, root: str, **selection) -> DataFrame:
    return kpis.dimension_values(_offers(spark, root, **selection))


def offer_catalog(spark: SparkSession, root: str, **selection) -> DataFrame:
    return kpis.offer_catalog(_offers(spark, root, **selection))


def reward_utilization(spark: SparkSession, root: str, **selection) -> DataFrame:
    return kpis.reward_utilization(_offers(spark, root, **selection))


def value_decomposition(spark: SparkSession, root: str, factors: dict[str, float] | None = None, **selection) -> DataFrame:
    return kpis.value_decomposition(_offers(spark, root, **selection), factors)


def monthly_vs_forecast(spark: SparkSession, root: str, forecast: DataFrame | None = None, **selection) -> DataFrame:
    return trends.monthly_vs_forecast(_offers(spark, root, **selection), forecast)


def offer_funnel(spark: SparkSession, root: str, **selection) -> DataFrame:
    return kpis.funnel(_offers(spark, root, **selection))


def weekly_rate_trend(spark: SparkSession, root: str, **selection) -> DataFrame:
    return trends.rate_trend(_offers(spark, root, **selection), "week")


def monthly_rate_trend(spark: SparkSession, root: str, **selection) -> DataFrame:
    return trends.rate_trend(_offers(spark, root, **selection), "month")


def weekly_visit_trend(spark: SparkSession, root: str, **selection) -> DataFrame:
    return trends.weekly_visit_trend(_offers(spark, root, **selection))


def reward_band_performance(spark: SparkSession, root: str, **selection) -> DataFrame:
    return kpis.reward_band_performance(_offers(spark, root, **selection))


def weekday_performance(spark: SparkSession, root: str, **selection) -> DataFrame:
    return trends.weekday_performance(_offers(spark, root, **selection))


def sample_offer_rows(spark: SparkSession, root: str, n: int = 5, seed: int = 42, **selection) -> DataFrame:
    return adhoc.sample_rows(_offers(spark, root, **selection), n, seed, "send_id")


def visit_uplift(spark: SparkSession, root: str, **selection) -> DataFrame:
    return drivers.visit_uplift(_offers(spark, root, **selection))


def redemption_rate_drivers(spark: SparkSession, root: str, **selection) -> DataFrame:
    return drivers.redemption_rate_drivers(_offers(spark, root, **selection))


def offer_companions(spark: SparkSession, root: str, k: int = 5, **selection) -> DataFrame:
    return responses.offer_companions(_offers(spark, root, **selection), k)


def time_to_redemption(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None, **selection) -> DataFrame:
    return responses.time_to_redemption(_offers(spark, root, **selection), as_of)


def redemption_rate_ranges(spark: SparkSession, root: str, **selection) -> DataFrame:
    return responses.redemption_rate_ranges(_offers(spark, root, **selection))


def headline_tiles(spark: SparkSession, root: str, **selection) -> DataFrame:
    return tiles.headline_tiles(_offers(spark, root, **selection))
