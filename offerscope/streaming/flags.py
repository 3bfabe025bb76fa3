"""Violation flags kept current by a stream, including collisions revealed by late offers.

Arriving offers are stored per micro-batch and by the last month they reach into
(``raw/epoch=<id>/last_month=<month>``). For each customer it touches, a micro-batch re-flags the
stored offers that start at or after the customer's earliest new start (so a late offer that
starts before offers already flagged corrects their collision flag). Offers that start earlier
cannot change; those still running then enter as a one-row summary of their latest end, and those
that ended before cannot collide. So only months since the micro-batch's earliest start are read;
a single very late offer makes that many months. The flags are stored under the micro-batch id (``flags/epoch=<id>``);
an offer's current flags are those of the latest micro-batch that flagged it. A micro-batch id is
committed after both writes; a replay overwrites its own folders, so nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerscope.operators.quality import FLAG_COLUMNS, offer_flags
from offerscope.sources.tables import OFFER_HISTORY_COLUMNS, schema_ddl
from offerscope.streaming.sink import VersionedTable

FLAG_INPUT = ["send_id", "customer_id", "segment", "offer_type", "customer_journey", "send_ts", "start_ts",
              "end_ts", "reward_usd", "redeemed"]


STORED_COLUMNS = [(name, kind) for name, kind in OFFER_HISTORY_COLUMNS if name in FLAG_INPUT] + [
    ("epoch", "bigint"), ("last_month", "date")]


def _store(offers: DataFrame, table_dir: str, epoch: int) -> None:
    last_month = F.trunc(F.to_date(F.greatest("start_ts", "end_ts")), "month")
    (offers.withColumn("last_month", last_month)
     .write.mode("overwrite").partitionBy("last_month").parquet(f"{table_dir}/raw/epoch={epoch}"))


def _stored(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(schema_ddl(STORED_COLUMNS)).parquet(f"{table_dir}/raw")


def stored_since(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The offers of ``stored`` that run or start in or after the month of the earliest start in ``rows``."""
    earliest = rows.agg(F.trunc(F.to_date(F.min("start_ts")), "month").alias("month")).first()["month"]
    return stored.where(F.col("last_month") >= F.lit(earliest).cast("date"))


def start_qc_flags(offers: DataFrame, eligibility_rules: DataFrame, journey_rules: DataFrame, table_dir: str,
                   checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    spark = offers.sparkSession
    ledger = VersionedTable(spark, f"{table_dir}/ledger")

    def apply(batch: DataFrame, epoch: int) -> None:
        if ledger.is_committed(epoch):
            return
        last = ledger.latest_epoch()
        _store(batch, table_dir, epoch)
        stored = _stored(spark, table_dir)
        rows = stored.where(F.col("epoch") == epoch).select(*FLAG_INPUT)
        if last is None:
            history, carry = rows, None
        else:
            first_new = rows.groupBy("customer_id").agg(F.min("start_ts").alias("_first"))
            earlier = stored_since(stored.where(F.col("epoch") <= last), rows)
            mine = earlier.select(*FLAG_INPUT).join(first_new, "customer_id")
            later = F.col("start_ts") >= F.col("_first")
            history = mine.where(later).select(*FLAG_INPUT).unionByName(rows)
            before = mine.where(F.col("start_ts") < F.col("_first"))
            carry = before.groupBy("customer_id").agg(
                F.max("end_ts").alias("carry_end"),
                F.max(F.when(F.col("redeemed") == 1, F.col("end_ts"))).alias("carry_red_end"))
        flagged = offer_flags(history, eligibility_rules, journey_rules, carry).select("send_id", *FLAG_COLUMNS)
        flagged.dropDuplicates(["send_id"]).write.mode("overwrite").parquet(f"{table_dir}/flags/epoch={epoch}")
        ledger.commit(spark.createDataFrame([(int(epoch),)], "epoch bigint"), epoch)

    writer = offers.select(*FLAG_INPUT).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_qc_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per stored offer row with its latest flags."""
    last = VersionedTable(spark, f"{table_dir}/ledger").latest_epoch()
    if last is None:
        return spark.createDataFrame([], "send_id bigint, " + ", ".join(f"{c} boolean" for c in FLAG_COLUMNS))
    raw = _stored(spark, table_dir).where(F.col("epoch") <= last)
    flags = spark.read.parquet(f"{table_dir}/flags").where(F.col("epoch") <= last)
    latest = flags.groupBy("send_id").agg(F.max_by(F.struct(*FLAG_COLUMNS), F.col("epoch")).alias("_f"))
    return raw.select("send_id").join(latest, "send_id", "left").select(
        "send_id", *[F.col(f"_f.{c}").alias(c) for c in FLAG_COLUMNS])
