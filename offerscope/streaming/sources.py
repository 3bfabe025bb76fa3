"""Streaming readers for landing folders of offer rows and feed files.

A micro-batch takes what has landed up to a number of bytes, so the number of micro-batches follows
the amount of data and not the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerscope.sources.tables import OFFER_FEED_COLUMNS, OFFER_HISTORY_COLUMNS, conform, schema_ddl

# Every micro-batch also reads stored results, so few large ones cost least.
MAX_BYTES_PER_TRIGGER = 2_000_000_000


def _landed(spark: SparkSession, landing: str, columns: list[tuple[str, str]], max_bytes: int) -> DataFrame:
    raw = spark.readStream.schema(schema_ddl(columns)).option("maxBytesPerTrigger", max_bytes).parquet(landing)
    return conform(raw, columns)


def offer_stream(spark: SparkSession, landing: str, max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Offer-history rows arriving as Parquet files in ``landing`` (oldest files first)."""
    return _landed(spark, landing, OFFER_HISTORY_COLUMNS, max_bytes_per_trigger)


def feed_stream(spark: SparkSession, landing: str, max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Landing-feed lines arriving as Parquet files (one file per landing batch)."""
    return _landed(spark, landing, OFFER_FEED_COLUMNS, max_bytes_per_trigger)
