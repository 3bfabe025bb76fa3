"""What moves results: matched store visits, and the parts of a change in redemption rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPLIFT_DIMENSIONS = ("subcategory", "segment", "region", "offer_type")
RATE_DIMENSIONS = ("offer_type", "region", "subcategory", "segment", "loyalty_tier", "customer_journey")


def _dimension_values(names: tuple[str, ...]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(n).alias("value")) for n in names]))


def visit_uplift(offers: DataFrame) -> DataFrame:
    """Store visits of redeemed offers against comparable unredeemed ones, per dimension value.

    Offers are comparable when subcategory, segment, region, offer type and lifecycle stage are
    equal. A redeemed offer without a comparable unredeemed one is ``unmatched`` and enters no
    mean. The history is read once and reduced to one row per group of comparable offers.
    """
    alike = [*UPLIFT_DIMENSIONS, "customer_journey"]
    known = offers.where(" and ".join(f"{c} is not null" for c in [*alike, "visited", "redeemed"]))
    taken, left = F.col("redeemed") == 1, F.col("redeemed") == 0
    groups = known.groupBy(*alike).agg(
        F.count_if(taken).alias("n"), F.sum(F.when(taken, F.col("visited"))).alias("visits"),
        F.avg(F.when(left, F.col("visited"))).alias("usual")).where("n > 0")
    matched = F.when(F.col("usual").isNotNull(), F.col("n")).otherwise(0)
    out = groups.select("*", _dimension_values(UPLIFT_DIMENSIONS).alias("d")).groupBy("d.dimension", "d.value").agg(
        F.sum(matched).alias("matched"), F.sum(F.col("n") - matched).alias("unmatched"),
        F.sum(F.when(matched > 0, F.col("visits"))).alias("v"), F.sum(F.col("usual") * F.col("n")).alias("e"))
    out = out.withColumns({"visits": F.try_divide("v", "matched"), "expected_visits": F.try_divide("e", "matched")})
    out = out.withColumn("uplift", F.col("visits") - F.col("expected_visits"))
    return out.select("dimension", "value", "matched", "unmatched", "visits", "expected_visits", "uplift",
                      (F.try_divide("uplift", "expected_visits") * 100).alias("uplift_pct"))


def redemption_rate_drivers(offers: DataFrame) -> DataFrame:
    """Each month's change in redemption rate, split by dimension value into two effects.

    ``mix_effect``: the value took a larger or smaller share of offers than in the month before.
    ``rate_effect``: its own offers were redeemed more or less often. Within a month and dimension
    both add up to the change of the overall rate. NULL is a value of its own.
    """
    dated = offers.where("send_ts is not null and redeemed is not null")
    month = F.trunc(F.to_date("send_ts"), "month").alias("month")
    cells = dated.select(month, "redeemed", _dimension_values(RATE_DIMENSIONS).alias("d")).groupBy(
        "month", "d.dimension", "d.value").agg(F.count(F.lit(1)).alias("n"), F.sum("redeemed").alias("r"))
    in_order = Window.orderBy("month")  # one row per month
    months = cells.where(F.col("dimension") == RATE_DIMENSIONS[0]).groupBy("month").agg(
        F.sum("n").alias("offers"), (F.sum("r") / F.sum("n")).alias("overall")).withColumns(
        {"next": F.lead("month").over(in_order), "prev_overall": F.lag("overall").over(in_order)})
    rated = cells.join(months, "month").withColumns({"share": F.col("n") / F.col("offers"), "rate": F.col("r") / F.col("n")})
    none = F.lit(None).cast("double")
    now = rated.select("month", "dimension", "value", "share", "rate", none.alias("prev_share"), none.alias("prev_rate"))
    then = rated.where("next is not null").select("next", "dimension", "value", none, none, "share", "rate")
    both = now.union(then).groupBy("month", "dimension", "value").agg(
        *[F.max(c).alias(c) for c in ("share", "rate", "prev_share", "prev_rate")]).fillna(0.0, ["share", "prev_share"])
    both = both.join(months.where("prev_overall is not null").select("month", "prev_overall"), "month")
    before = F.coalesce("prev_rate", "prev_overall")
    return both.select(
        "month", "dimension", "value", "share", "rate", "prev_share", "prev_rate",
        ((F.col("share") - F.col("prev_share")) * (before - F.col("prev_overall"))).alias("mix_effect"),
        F.when(F.col("share") == 0, 0.0).otherwise(F.col("share") * (F.col("rate") - before)).alias("rate_effect"))
