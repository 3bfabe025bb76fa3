"""Learning jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from offerscope.operators import lifecycle, modeling
from offerscope.operators import scenarios as sc
from offerscope.sources.tables import read_aliases, read_constraints, read_offer_history


def fit_response_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Per cell: fitted elasticity, maximum lift and base rate, with the planners' values."""
    return modeling.elasticity_report(read_offer_history(spark, root), read_constraints(spark, root),
                                      read_aliases(spark, root))


def redemption_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Learned probability of redemption for every offer row."""
    return modeling.redemption_propensity(read_offer_history(spark, root))


def next_best_offer(spark: SparkSession, root: str) -> DataFrame:
    """Recommended offer type and generosity per customer."""
    offers = read_offer_history(spark, root)
    return modeling.next_best_offer(offers, sc.constraint_signals(read_constraints(spark, root)), read_aliases(spark, root))


def customer_lapse_risk(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Learned probability that each active customer lapses next, from offers sent before ``as_of``."""
    return lifecycle.lapse_risk(read_offer_history(spark, root), as_of)
