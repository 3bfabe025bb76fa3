"""Whom to send a cell's campaign to: the customers most likely to redeem it.

The probability is the cell's redemption rate, times how customers in the same lifecycle stage respond, times how the
customer responded so far compared with what those two let expect. Few offers say little about a person, so the last
factor is pulled toward 1, the more the less customers differ in the history. Sums are taken in decimals, so equal
input gives equal audiences.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.operators.responses import GUEST_CARD
from offerscope.operators.scenarios import CELL
from offerscope.session import shared_dir

# A cell's own rate counts as much as the overall rate once it rests on this many offers.
PRIOR_OFFERS = 50
# Steps of probability in which a cell's candidates are ranked, each by itself.
STEPS = 100_000


def _exact(value: Column) -> Column:
    return F.sum(value.cast("decimal(38,12)"))


def redemption_chances(offers: DataFrame, guest_card: str | None = GUEST_CARD) -> DataFrame:
    """``probability`` that a customer redeems an offer of the cell, for every cell that they had offers of."""
    shared_dir(offers.sparkSession)
    dated = offers.where(F.expr("send_ts is not null and subcategory is not null and segment is not null and offer_type is not null"))
    dated = dated.where(~F.col("customer_id").eqNullSafe(guest_card))
    facts = dated.groupBy("customer_id", *CELL, "customer_journey").agg(
        F.count("redeemed").alias("n"), F.coalesce(F.sum("redeemed"), F.lit(0)).alias("r"), F.max(F.struct("send_ts", "send_id")).alias("last")).checkpoint()
    n, r = facts.agg(F.sum("n"), F.sum("r")).first()
    overall = (r or 0) / (n or 1)
    cells = facts.groupBy(*CELL).agg(((F.sum("r") + PRIOR_OFFERS * overall) / (F.sum("n") + PRIOR_OFFERS)).alias("rate"))
    rated = facts.join(F.broadcast(cells), CELL)
    expected = _exact(F.col("n") * F.col("rate"))
    stages = rated.where("customer_journey is not null").groupBy("customer_journey").agg(
        ((F.sum("r") + PRIOR_OFFERS) / (expected + PRIOR_OFFERS)).cast("double").alias("stage"))
    mean = F.col("rate") * F.coalesce("stage", F.lit(1.0))
    # There are few stages and cells; a shuffle by them would put most offers into a few tasks.
    people = rated.join(F.broadcast(stages), "customer_journey", "left").groupBy("customer_id").agg(
        F.sum("r").alias("redeemed"), _exact(F.col("n") * mean).cast("double").alias("expected"), _exact(F.col("n") * mean * (1 - mean)).cast("double").alias("noise"),
        F.max_by("stage", F.when(F.col("stage").isNotNull(), F.col("last"))).alias("stage"))
    # How much customers differ beyond chance, relative to what is expected of them.
    beyond, scale = people.agg(_exact((F.col("redeemed") - F.col("expected")) ** 2 - F.col("noise")), _exact(F.col("expected") ** 2)).first()
    prior = 1 / max(float(beyond or 0) / float(scale or 1), 1e-3)
    own = (F.col("redeemed") + prior) / (F.col("expected") + prior)
    chance = F.col("rate") * F.coalesce("stage", F.lit(1.0)) * own
    return facts.select("customer_id", *CELL).distinct().join(F.broadcast(cells), CELL).join(people, "customer_id").select(
        *CELL, "customer_id", F.least(F.lit(1.0), chance).alias("probability"))


def campaign_audience(offers: DataFrame, coverage: int | DataFrame = 30, as_of: dt.date | str | None = None, guest_card: str | None = GUEST_CARD) -> DataFrame:
    """The most likely redeemers of each cell, as many as ``coverage`` percent of its customers, with ``rank`` and ``probability``.

    ``coverage`` is one figure for all cells or a plan with the cell and its ``coverage``, where NULL means no campaign. Only
    offers sent before ``as_of`` are looked at. Ties go to the smaller customer id. The shared guest card is left out.
    """
    if as_of is not None:
        offers = offers.where(F.col("send_ts") < F.lit(str(as_of)).cast("timestamp_ntz"))
    chances = redemption_chances(offers, guest_card).withColumn("step", F.floor(F.col("probability") * STEPS))
    steps = chances.groupBy(*CELL, "step").agg(F.count("*").alias("n"))
    above = Window.partitionBy(*CELL).orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumns({"before": F.coalesce(F.sum("n").over(above), F.lit(0)), "all": F.sum("n").over(Window.partitionBy(*CELL))})
    steps = steps.withColumn("coverage", F.lit(coverage)) if isinstance(coverage, int) else steps.join(coverage.select(*CELL, "coverage"), CELL)
    steps = steps.withColumn("places", F.floor(F.col("all") * F.col("coverage") / 100)).where("before < places").drop("n", "all", "coverage")
    within = F.row_number().over(Window.partitionBy(*CELL, "step").orderBy(F.desc("probability"), "customer_id"))
    ranked = chances.join(steps, [*CELL, "step"]).withColumn("rank", (F.col("before") + within).cast("int"))
    return ranked.where("rank <= places").select(*CELL, "customer_id", "rank", "probability")
