"""Daily send, activation, redemption and incremental-revenue totals kept current by a stream.

A streaming aggregation per send date keeps running totals in Spark's state store (one row
per day, so state stays small without a watermark, and rows arriving weeks late still land
in their day). In update mode each micro-batch emits the new totals of the days it touched,
which are upserted into a versioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerscope.streaming.sink import VersionedTable


def daily_totals(offers: DataFrame) -> DataFrame:
    return (offers.where(F.col("send_ts").isNotNull())
            .groupBy(F.to_date("send_ts").alias("send_date"))
            .agg(F.count(F.lit(1)).alias("offers"), F.sum("activated").alias("activated"),
                 F.sum("redeemed").alias("redeemed"), F.sum("incremental_revenue").alias("incremental_revenue")))


def start_daily_kpis(offers: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has landed and stops."""
    spark = offers.sparkSession
    table = VersionedTable(spark, table_dir)

    def upsert(batch: DataFrame, epoch: int) -> None:
        table.upsert(batch, ["send_date"], epoch)

    writer = (daily_totals(offers).writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_daily_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    current = VersionedTable(spark, table_dir).current()
    if current is None:
        return spark.createDataFrame([], "send_date date, offers bigint, activated bigint, redeemed bigint, incremental_revenue double")
    return current.select("send_date", F.col("offers").cast("bigint").alias("offers"),
                          F.coalesce("activated", F.lit(0)).cast("bigint").alias("activated"),
                          F.coalesce("redeemed", F.lit(0)).cast("bigint").alias("redeemed"),
                          F.coalesce("incremental_revenue", F.lit(0.0)).alias("incremental_revenue"))
