"""Header CSV exports of the offer history and the scenario constraints.

The exports use the dashboard's column names (``Offer_ID``, ``SubCategory2``, …). Every field
is read as text and converted with ``try_cast``/``try_to_timestamp`` so a malformed value
becomes NULL and its row is kept. Files without a record id get one at the scan; persist the
result (or write it out) before relying on those ids, as they follow file splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerscope.sources.tables import CONSTRAINT_COLUMNS, OFFER_HISTORY_COLUMNS, conform

# Quotes inside a quoted field are doubled, and a backslash is a character like any other. Records with
# too few or too many fields and files whose header lines differ raise errors; that needs every column
# to be parsed, since pruned records are not checked for their number of fields.
CSV_OPTIONS = {"header": True, "inferSchema": False, "escape": '"', "mode": "FAILFAST", "columnPruning": False, "enforceSchema": False}

# Export column name → library column name, in export order.
OFFER_EXPORT_COLUMNS = {
    "Offer_ID": "offer_id",
    "Customer_ID": "customer_id",
    "Offer_Title": "offer_title",
    "Offer_Type": "offer_type",
    "Region": "region",
    "SubCategory2": "subcategory",
    "Segment": "segment",
    "Loyalty_Tier": "loyalty_tier",
    "Customer_Journey": "customer_journey",
    "Duration_Type": "duration_type",
    "Offer_Send_Date": "send_ts",
    "Offer_Start_Date": "start_ts",
    "Offer_End_Date": "end_ts",
    "Offer_Open_Date": "open_ts",
    "Offer_Activation_Date": "activation_ts",
    "Offer_Redeem_Date": "redeem_ts",
    "Opened": "opened",
    "Activated": "activated",
    "Redeemed": "redeemed",
    "Offer_Period_Visited": "visited",
    "Reward_Value_USD": "reward_usd",
    "Incremental_Revenue": "incremental_revenue",
    "Achievement_Rate": "achievement_rate",
}

# Columns that exports for reloading have besides, under the library's names.
OFFER_RECORD_COLUMNS = {"send_id": "send_id", "ingested_at": "ingested_at"}

CONSTRAINT_EXPORT_COLUMNS = {
    "SubCategory2": "subcategory",
    "Segment": "segment",
    "Offer_Type": "offer_type",
    "Generosity": "generosity",
    "Generosity_Numeric": "generosity_numeric",
    "Elasticity": "elasticity",
    "Max_Inc": "max_inc",
    "Penalty_Adjustment": "penalty_adjustment",
    "Scenario_Insight": "scenario_insight",
}


def parse_timestamp(text: Column) -> Column:
    """A timestamp without time zone from ISO-like text, NULL if the text is not a valid time."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed.try_cast("timestamp_ntz"))


def _typed(raw: Column, kind: str) -> Column:
    if kind == "timestamp_ntz":
        return parse_timestamp(raw)
    if kind in ("int", "bigint"):
        return F.coalesce(raw.try_cast(kind), raw.try_cast("double").try_cast(kind))
    if kind == "double":
        return raw.try_cast("double")
    return F.when(raw != "", raw)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records whose quoted fields may hold line breaks, each file's by many tasks unless it has such a field.

    A field that goes on in the next line leaves an odd number of quotes in its first line.
    """
    text, line = spark.read.text(path, lineSep="\n"), F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    goes_on = (quotes % 2 == 1) | F.rtrim(line, F.lit("\r")).contains("\r")
    file = F.col("_metadata.file_path")
    whole = [r["file"] for r in text.where(goes_on).select(file.alias("file")).distinct().collect()]
    by_file = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    by_line = spark.read.options(**CSV_OPTIONS).schema(by_file.schema).csv(path)
    if not whole:
        return by_line
    return by_line.where(~file.isin(whole)).unionByName(by_file.where(file.isin(whole)))


def read_offers(spark: SparkSession, path: str, fmt: str = "csv", multi_line: bool = False) -> DataFrame:
    """The offer history from an export (``fmt='csv'``, export column names) or Parquet.

    Large files are read by many tasks. ``multi_line`` reads exports whose quoted titles may hold line
    breaks; files that do hold some are then read by one task each. A record with too few or too many fields, such as
    half of one with a line break, raises an error.
    """
    if fmt == "parquet":
        return conform(spark.read.parquet(path), OFFER_HISTORY_COLUMNS)
    raw = _read_records(spark, path) if multi_line else spark.read.options(**CSV_OPTIONS).csv(path)
    kinds = dict(OFFER_HISTORY_COLUMNS)
    named = OFFER_EXPORT_COLUMNS | OFFER_RECORD_COLUMNS
    cols = [_typed(F.col(src), kinds[dst]).alias(dst) for src, dst in named.items() if src in raw.columns]
    df = raw.select(*cols)
    if "send_id" not in df.columns:
        df = df.withColumn("send_id", F.monotonically_increasing_id())
    if "ingested_at" not in df.columns:
        df = df.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    for name, kind in OFFER_HISTORY_COLUMNS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(kind))
    return conform(df, OFFER_HISTORY_COLUMNS)


def read_constraints(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Scenario constraints from an export, with ``constraint_id`` numbering rows in file order.

    The table is small, so files are read whole and insight texts may hold line breaks.
    """
    if fmt == "parquet":
        return conform(spark.read.parquet(path), CONSTRAINT_COLUMNS)
    raw = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    kinds = dict(CONSTRAINT_COLUMNS)
    cols = [_typed(F.col(src), kinds[dst]).alias(dst) for src, dst in CONSTRAINT_EXPORT_COLUMNS.items()
            if src in raw.columns]
    # File order: increasing ids follow the file splits in order; row_number makes them 1, 2, …
    # (a planning table of fixed size, so one ordered partition is fine).
    ordered = raw.select(*cols).withColumn("_pos", F.monotonically_increasing_id())
    ordered = ordered.withColumn("constraint_id", F.row_number().over(Window.orderBy("_pos")).cast("bigint")).drop("_pos")
    for name, kind in CONSTRAINT_COLUMNS:
        if name not in ordered.columns:
            ordered = ordered.withColumn(name, F.lit(None).cast(kind))
    return conform(ordered, CONSTRAINT_COLUMNS)
