"""Planning jobs over a folder of tables: revenue forecasts, budgets and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.operators import audience, budget, collisions, forecasting, reach
from offerscope.operators import scenarios as sc
from offerscope.plans.storage import output_path, read_latest, write_table
from offerscope.sources.tables import read_aliases, read_constraints, read_offer_history


def incremental_revenue_forecast(spark: SparkSession, root: str, forecast: DataFrame | None = None) -> DataFrame:
    """Each subcategory's monthly incremental revenue beside what earlier months let expect; stores the table.

    ``forecast`` may supply planners' own figures (``subcategory``, ``month``, ``forecast``).
    """
    table = forecasting.revenue_forecast(read_offer_history(spark, root), forecast)
    return write_table(table, output_path(spark, "revenue_forecast", root, "forecast"))


def campaign_budget_allocation(spark: SparkSession, root: str, total: float | None = None) -> DataFrame:
    """The generosity and coverage of each cell's campaign that bring most profit within a budget of ``total`` dollars."""
    baselines = write_table(sc.cell_baselines(read_offer_history(spark, root)), output_path(spark, "budget", root, "baselines"))
    options = write_table(budget.campaign_options(baselines, sc.constraint_signals(read_constraints(spark, root)), read_aliases(spark, root)),
                          output_path(spark, "budget", root, "options"))
    plan = budget.allocate(options, total)
    amounts = [F.coalesce(f"campaign.{c}", F.lit(0.0)).alias(c) for c in ("redemptions", "cost", "profit")]
    return baselines.select(*sc.CELL).join(plan, sc.CELL, "left").select(*sc.CELL, "campaign.generosity", "campaign.coverage", *amounts)


def campaign_audience(spark: SparkSession, root: str, coverage: int | DataFrame = 30, as_of: str | None = None) -> DataFrame:
    """The customers that each cell's campaign goes to, stored as the table that campaigns are sent from.

    ``coverage`` may be the result of :func:`campaign_budget_allocation`.
    """
    chosen = audience.campaign_audience(read_offer_history(spark, root), coverage, as_of)
    return write_table(chosen, output_path(spark, "campaign_audience", root, "audiences", as_of=as_of))


def collision_free_offers(spark: SparkSession, root: str) -> DataFrame:
    """Which of each customer's overlapping offers to keep so that none collide and most expected revenue remains."""
    offers = read_offer_history(spark, root)
    return collisions.collision_free(offers, sc.cell_baselines(offers))


def rolling_reach(spark: SparkSession, root: str) -> DataFrame:
    """Customers reached in the last 7, 30 and 90 days; stores the daily reach that :func:`reach_between` reads."""
    return reach.rolling_reach(write_table(reach.daily_reach(read_offer_history(spark, root)), _reach_path(spark, root)))


def reach_between(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Customers reached from ``start`` to ``end`` in every slice, from the stored daily reach alone."""
    daily = read_latest(spark, _reach_path(spark, root))
    if daily is None:
        raise ValueError("no daily reach is stored yet; run rolling_reach first")
    return reach.reach_between(daily, start, end)


def _reach_path(spark: SparkSession, root: str) -> str:
    return output_path(spark, "reach", root, "daily")
