"""Time trends: daily, weekly and monthly series, weekday pattern and forecast comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.functions.dates import period_start, weekday_name, weekday_order
from offerscope.functions.numeric import pct, round_even, sum0, sum0_double


def daily_activity_trend(offers: DataFrame) -> DataFrame:
    """Activations and redemptions per send date (days with rows only)."""
    return (offers.where(F.col("send_ts").isNotNull())
            .groupBy(F.to_date("send_ts").alias("send_date"))
            .agg(sum0("activated").alias("activated"), sum0("redeemed").alias("redeemed")))


def _period_spine(agg: DataFrame, key: str, step: str) -> DataFrame:
    """Every period start from the smallest to the largest ``key`` of ``agg`` (one column ``key``)."""
    bounds = agg.agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr(f"interval 1 {step}"))).alias(key))


def rate_trend(offers: DataFrame, grain: str) -> DataFrame:
    """Activation and redemption rates per week or month, empty periods filled.

    Weeks run Monday to Sunday and are labelled by their Sunday (``week_end``); months are
    labelled by their last day (``month_end``). Empty periods have zero counts and NULL rates.
    The spine is built on period starts, so month arithmetic never drifts across month ends.
    """
    if grain not in ("week", "month"):
        raise ValueError("grain must be 'week' or 'month'")
    agg = (offers.where(F.col("send_ts").isNotNull())
           .groupBy(period_start("send_ts", grain).alias("p"))
           .agg(F.count(F.lit(1)).alias("offers"), sum0("activated").alias("activated"),
                sum0("redeemed").alias("redeemed")))
    spine = _period_spine(agg, "p", grain)
    filled = spine.join(agg, "p", "left")
    label = F.date_add("p", 6) if grain == "week" else F.last_day("p")
    name = "week_end" if grain == "week" else "month_end"
    offers_c = F.coalesce(F.col("offers"), F.lit(0)).cast("bigint")
    act = F.coalesce(F.col("activated"), F.lit(0)).cast("bigint")
    red = F.coalesce(F.col("redeemed"), F.lit(0)).cast("bigint")
    out = filled.select(label.alias(name), offers_c.alias("offers"), act.alias("activated"), red.alias("redeemed"))
    out = out.withColumns({"activation_rate": pct("activated", "offers"),
                           "redemption_rate": pct("redeemed", "offers")})
    return out.withColumn("drop_off", F.col("activation_rate") - F.col("redemption_rate"))


def weekly_visit_trend(offers: DataFrame) -> DataFrame:
    """Per Monday-start week: visits and redemptions per distinct offer code sent."""
    agg = (offers.where(F.col("send_ts").isNotNull())
           .groupBy(period_start("send_ts", "week").alias("week_start"))
           .agg(sum0("visited").alias("visits"), F.count_distinct("offer_id").alias("distinct_offers"),
                sum0("redeemed").alias("redeemed")))
    return agg.select("week_start", "visits", "distinct_offers", "redeemed",
                      pct("visits", "distinct_offers").alias("visit_rate"),
                      pct("redeemed", "distinct_offers").alias("achievement_rate"))


def weekday_performance(offers: DataFrame) -> DataFrame:
    """Redemptions per distinct offer code by send weekday, Monday first, rate to 2 decimals."""
    agg = (offers.where(F.col("send_ts").isNotNull())
           .groupBy(weekday_name("send_ts").alias("weekday"), weekday_order("send_ts").alias("weekday_order"))
           .agg(F.count_distinct("offer_id").alias("distinct_offers"), sum0("redeemed").alias("redeemed")))
    return agg.select("weekday", "weekday_order", "distinct_offers", "redeemed",
                      round_even(pct("redeemed", "distinct_offers"), 2).alias("rate"))


def default_forecast(*series: str) -> Column:
    """The forecast that stands in for a missing one: 0.9 of ``actual``, except that with three or
    more months in a series the 2nd month uses 1.2 and the 4th 1.1."""
    months = F.count(F.lit(1)).over(Window.partitionBy(*series))
    at = F.row_number().over(Window.partitionBy(*series).orderBy("month"))
    factor = F.when((months >= 3) & (at == 2), 1.2).when((months >= 3) & (at == 4), 1.1).otherwise(0.9)
    return F.col("actual") * factor


def index_against_forecast() -> Column:
    """How far ``actual`` lies above ``forecast``, in percent; NULL with a forecast of 0."""
    return (F.try_divide(F.col("actual"), F.col("forecast")) - 1.0) * 100.0


def monthly_vs_forecast(offers: DataFrame, forecast: DataFrame | None = None) -> DataFrame:
    """Monthly incremental revenue against a forecast, with the performance index.

    Without a ``forecast`` table (columns ``month``, ``forecast``) :func:`default_forecast` is used;
    its windows run over the monthly rows only.
    """
    agg = (offers.where(F.col("send_ts").isNotNull())
           .groupBy(F.date_format("send_ts", "yyyy-MM").alias("month"))
           .agg(sum0_double("incremental_revenue").alias("actual")))
    if forecast is None:
        out = agg.select("month", "actual", default_forecast().alias("forecast"))
    else:
        out = agg.join(forecast.select("month", F.col("forecast").cast("double")), "month", "left")
    return out.select("month", "actual", "forecast", index_against_forecast().alias("index_pct"))


def weekly_achievement(offers: DataFrame) -> DataFrame:
    """Per Monday-start week: offers and mean redemption flag (no empty weeks)."""
    return (offers.where(F.col("send_ts").isNotNull())
            .groupBy(period_start("send_ts", "week").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("offers"), F.avg("redeemed").alias("achievement")))


def activity_trend(offers: DataFrame, grain: str = "day") -> DataFrame:
    """Activated and redeemed sums per send day, Monday-start week or month start."""
    key = F.to_date("send_ts") if grain == "day" else period_start("send_ts", grain)
    return (offers.where(F.col("send_ts").isNotNull())
            .groupBy(key.alias("period"))
            .agg(sum0("activated").alias("activated"), sum0("redeemed").alias("redeemed")))
