"""Quality-control and lifecycle jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerscope.operators import alerts, lifecycle, quality
from offerscope.operators.customer_order import with_earlier_overlap
from offerscope.plans.storage import output_path, write_table
from offerscope.sources.tables import read_eligibility_rules, read_journey_rules, read_offer_history


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return quality.offer_flags(read_offer_history(spark, root), read_eligibility_rules(spark, root),
                               read_journey_rules(spark, root))


def offer_flags(spark: SparkSession, root: str) -> DataFrame:
    """The five violation flags of every offer row, keyed by send_id (repeats kept)."""
    return _flagged(spark, root).select("send_id", *quality.FLAG_COLUMNS)


def qc_daily(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily quality table (date × journey) and return it from storage."""
    daily = quality.qc_daily(_flagged(spark, root), read_offer_history(spark, root))
    return write_table(daily, output_path(spark, "qc_daily", root, "qc_daily"))


def qc_journey_scores(spark: SparkSession, root: str, journeys: tuple[str, ...] | None = None,
                      start=None, end=None, invert_errors: bool = False) -> DataFrame:
    return quality.qc_journey_scores(qc_daily(spark, root), journeys, start, end, invert_errors)


def qc_volume_trend(spark: SparkSession, root: str, grain: str = "week") -> DataFrame:
    return quality.qc_volume_trend(qc_daily(spark, root), grain)


def qc_metric_status(spark: SparkSession, root: str) -> DataFrame:
    return quality.qc_metric_status(qc_daily(spark, root))


def qc_alerts(spark: SparkSession, root: str, daily: DataFrame | None = None, min_days: int = 7, strictness: float = 3.0) -> DataFrame:
    """Lasting shifts of each journey's quality metrics, stored as the alerts table; ``daily`` may supply the quality table."""
    found = alerts.metric_alerts(qc_daily(spark, root) if daily is None else daily, min_days, strictness)
    return write_table(found, output_path(spark, "qc_alerts", root, "alerts"))


def qc_scorecard_run(spark: SparkSession, root: str) -> DataFrame:
    """Flag every offer, store the flag table and the daily quality table, score each journey.

    The flag table keeps each offer's key, customer, journey, send time, redemption and reward
    beside its flags: what the daily metrics need. The daily table is read back from storage
    before scoring, so scores come from exactly the stored rows.
    """
    kept = ["send_id", "customer_id", "customer_journey", "send_ts", "redeemed", "reward_usd",
            *quality.FLAG_COLUMNS, "collision_redeemed_together"]
    flags = write_table(_flagged(spark, root).select(*kept), output_path(spark, "qc_scorecard", root, "offer_flags"))
    daily = write_table(quality.qc_daily(flags), output_path(spark, "qc_scorecard", root, "qc_daily"))
    return quality.qc_journey_scores(daily)


def customer_collision_summary(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.customer_collision_summary(with_earlier_overlap(read_offer_history(spark, root)))


def customer_response_profile(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.customer_response_profile(read_offer_history(spark, root))


def journey_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.transition_matrix(lifecycle.monthly_stages(read_offer_history(spark, root)))


def journey_migration(spark: SparkSession, root: str) -> DataFrame:
    """Monthly migration rates, stored as the monthly migration table and returned from it."""
    rates = lifecycle.migration_rates(lifecycle.monthly_stages(read_offer_history(spark, root)))
    return write_table(rates, output_path(spark, "journey_migration", root, "migration"))


def lifecycle_migration_run(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly migration table and report the average of each rate."""
    rates = lifecycle.migration_rates(lifecycle.monthly_stages(read_offer_history(spark, root)))
    stored = write_table(rates, output_path(spark, "lifecycle_migration", root, "migration"))
    return lifecycle.migration_kpis(stored)


def offer_history_quality(spark: SparkSession, root: str) -> DataFrame:
    """Data-rule violations of the offer history, stored as a report table."""
    report = quality.offer_history_quality(read_offer_history(spark, root))
    return write_table(report, output_path(spark, "offer_history_quality", root, "report"))


def cohort_redemption_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly customers, offers and redemption rate of each first-offer-month cohort."""
    return lifecycle.cohort_redemption(read_offer_history(spark, root))


def offer_fatigue_curve(spark: SparkSession, root: str) -> DataFrame:
    """Redemption rate by the number of offers a customer got in the 30 days before."""
    return lifecycle.offer_fatigue(read_offer_history(spark, root), 30)
