"""Typed readers for the Parquet tables the library works on.

Every reader selects columns by name and casts them to the types below, so a file with extra
columns or a slightly different physical type still yields the documented schema. Column
pruning and filters still reach the Parquet scan because the casts are no-ops on matching types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OFFER_HISTORY_COLUMNS: list[tuple[str, str]] = [
    ("send_id", "bigint"),
    ("offer_id", "string"),
    ("customer_id", "string"),
    ("offer_title", "string"),
    ("offer_type", "string"),
    ("region", "string"),
    ("subcategory", "string"),
    ("segment", "string"),
    ("loyalty_tier", "string"),
    ("customer_journey", "string"),
    ("duration_type", "string"),
    ("send_ts", "timestamp_ntz"),
    ("start_ts", "timestamp_ntz"),
    ("end_ts", "timestamp_ntz"),
    ("open_ts", "timestamp_ntz"),
    ("activation_ts", "timestamp_ntz"),
    ("redeem_ts", "timestamp_ntz"),
    ("opened", "int"),
    ("activated", "int"),
    ("redeemed", "int"),
    ("visited", "int"),
    ("reward_usd", "double"),
    ("incremental_revenue", "double"),
    ("achievement_rate", "double"),
    ("ingested_at", "timestamp_ntz"),
]

OFFER_FEED_FIELDS: list[str] = [
    "send_id", "offer_id", "customer_id", "offer_title", "offer_type", "region", "subcategory",
    "segment", "loyalty_tier", "customer_journey", "duration_type", "offer_send_date",
    "offer_start_date", "offer_end_date", "offer_open_date", "offer_activation_date",
    "offer_redeem_date", "opened", "activated", "redeemed", "offer_period_visited",
    "reward_value_usd", "incremental_revenue", "achievement_rate",
]

OFFER_FEED_COLUMNS: list[tuple[str, str]] = [
    ("file_name", "string"),
    ("line_no", "bigint"),
    ("batch_id", "bigint"),
    ("landed_at", "timestamp_ntz"),
] + [(name, "string") for name in OFFER_FEED_FIELDS]

SCENARIO_COLUMNS: list[tuple[str, str]] = [
    ("scenario_id", "bigint"),
    ("subcategory", "string"),
    ("segment", "string"),
    ("offer_type", "string"),
    ("generosity", "int"),
    ("coverage", "int"),
    ("window_start", "date"),
    ("window_end", "date"),
    ("created_at", "timestamp_ntz"),
]

CONSTRAINT_COLUMNS: list[tuple[str, str]] = [
    ("constraint_id", "bigint"),
    ("subcategory", "string"),
    ("segment", "string"),
    ("offer_type", "string"),
    ("generosity", "string"),
    ("generosity_numeric", "double"),
    ("elasticity", "double"),
    ("max_inc", "double"),
    ("penalty_adjustment", "double"),
    ("scenario_insight", "string"),
]

ALIAS_COLUMNS: list[tuple[str, str]] = [("subcategory", "string"), ("constraint_subcategory", "string")]
ELIGIBILITY_COLUMNS: list[tuple[str, str]] = [
    ("segment", "string"), ("offer_type", "string"), ("max_reward_usd", "double"),
]
JOURNEY_RULE_COLUMNS: list[tuple[str, str]] = [("customer_journey", "string"), ("offer_type", "string")]

TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "offer_history": OFFER_HISTORY_COLUMNS,
    "offer_feed": OFFER_FEED_COLUMNS,
    "scenarios": SCENARIO_COLUMNS,
    "scenario_constraints": CONSTRAINT_COLUMNS,
    "subcategory_aliases": ALIAS_COLUMNS,
    "eligibility_rules": ELIGIBILITY_COLUMNS,
    "journey_rules": JOURNEY_RULE_COLUMNS,
}


def schema_ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as ``"send_id bigint, offer_id string"``."""
    return ", ".join(f"{name} {kind}" for name, kind in columns)


def _typed(name: str, kind: str) -> Column:
    col = F.col(name).cast(kind)
    if kind == "double":
        # NaN from upstream tools means "missing"; Spark would otherwise order it above every number.
        col = F.when(~F.isnan(col), col)
    return col.alias(name)


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` by name with their documented types."""
    return df.select(*[_typed(name, kind) for name, kind in columns])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` (``<root>/<name>.parquet``) with its schema."""
    return conform(spark.read.parquet(table_path(root, name)), TABLE_COLUMNS[name])


def read_offer_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offer_history")


def read_offer_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offer_feed")


def read_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scenarios")


def read_constraints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scenario_constraints")


def read_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subcategory_aliases")


def read_eligibility_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "eligibility_rules")


def read_journey_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "journey_rules")
