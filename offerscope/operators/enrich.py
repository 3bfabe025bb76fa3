"""Per-row derived columns: response timing and promotional economics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.functions.dates import elapsed_days, month_label, weekday_name
from offerscope.operators.kpis import DEFAULT_FACTORS


def with_response_fields(offers: DataFrame) -> DataFrame:
    """Adds send_date, time_to_respond (whole days start→redeem, floored), redeem_weekday,
    offer_month (``yyyy-MM``) and reward_utilized (redeemed × reward)."""
    return offers.withColumns({
        "send_date": F.to_date("send_ts"),
        "time_to_respond": elapsed_days("start_ts", "redeem_ts"),
        "redeem_weekday": weekday_name("redeem_ts"),
        "offer_month": month_label("send_ts"),
        "reward_utilized": F.col("redeemed") * F.col("reward_usd"),
    })


def with_offer_rating(df: DataFrame, col: str = "uplift_per_markdown") -> DataFrame:
    """VERY GOOD ≥ 5, GOOD ≥ 3, QUESTION ≥ 1.5, otherwise (NULL too) REVIEW."""
    v = F.col(col)
    rating = (F.when(v >= 5, F.lit("VERY GOOD")).when(v >= 3, F.lit("GOOD"))
              .when(v >= 1.5, F.lit("QUESTION")).otherwise(F.lit("REVIEW")))
    return df.withColumn("offer_rating", rating)


def with_promo_economics(offers: DataFrame, factors: dict[str, float] | None = None) -> DataFrame:
    """Promotional sales, cannibalization, markdown, profit, uplift per markdown, its rating and
    the forecast uplifts, from the planning factors (defaults are the range midpoints)."""
    f = {**DEFAULT_FACTORS, **(factors or {})}
    df = offers.withColumn("promo_sales", F.col("reward_usd") * F.lit(f["promo_sales"]))
    df = df.withColumn("base_sales", F.col("promo_sales") - F.col("incremental_revenue"))
    df = df.withColumns({
        "total_sales": F.col("promo_sales") + F.col("base_sales"),
        "baseline_impact": F.col("base_sales") * F.lit(f["baseline_impact"]),
        "promo_lift": F.col("incremental_revenue"),
        "cannibalization": -F.col("promo_sales") * F.lit(f["cannibalization"]),
        "distribution_impact": F.col("promo_sales") * F.lit(f["distribution_impact"]),
        "channel_impact": F.col("promo_sales") * F.lit(f["channel_impact"]),
        "markdown": F.col("promo_sales") * F.lit(f["markdown"]),
    })
    df = df.withColumns({
        "promo_profit": F.col("promo_sales") - F.col("markdown"),
        "uplift_per_markdown": F.col("promo_lift") / (F.col("markdown") + F.lit(1e-6)),
    })
    df = with_offer_rating(df)
    return df.withColumns({
        "forecast_sales_uplift": F.col("promo_sales") * F.lit(f["forecast_sales_uplift"]),
        "forecast_profit_uplift": F.col("promo_profit") * F.lit(f["forecast_profit_uplift"]),
        "forecast_volume_uplift": F.col("reward_usd") * F.lit(f["forecast_volume_uplift"]),
    })


PROMO_ECONOMICS_COLUMNS = ["send_id", "promo_sales", "base_sales", "total_sales", "baseline_impact", "promo_lift",
                           "cannibalization", "distribution_impact", "channel_impact", "markdown", "promo_profit",
                           "uplift_per_markdown", "offer_rating", "forecast_sales_uplift",
                           "forecast_profit_uplift", "forecast_volume_uplift"]

RESPONSE_FIELD_COLUMNS = ["send_id", "send_date", "time_to_respond", "redeem_weekday", "offer_month",
                          "reward_utilized"]


def with_display_labels(df: DataFrame, cols: list[str], names: dict[str, str] | None = None) -> DataFrame:
    """Dimension values shown with spaces for underscores, and report column names.

    Apply after grouping: labels are for display, groups stay on the stored values.
    """
    out = df.withColumns({c: F.translate(F.col(c), "_", " ") for c in cols})
    return out.withColumnsRenamed(names) if names else out
