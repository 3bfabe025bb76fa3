"""Monthly lifecycle migration rates kept current by a stream.

Each micro-batch is first reduced to one row per customer and month: the stage of the customer's
last offer that month. These rows are stored by customer bucket. For the customers it touches, a
micro-batch compares their month-to-month transitions before and after, late offers included, and
adds only the difference to a versioned table of transition counts, from which the rates are read.
However many offers one customer gets, at most one row per active month is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerscope.functions.numeric import pct
from offerscope.operators.lifecycle import MIGRATIONS
from offerscope.plans.storage import read_if_exists
from offerscope.streaming.sink import VersionedTable

CUSTOMER_BUCKETS = 256


def customer_months(offers: DataFrame) -> DataFrame:
    """One row (``bucket``, ``customer_id``, ``month``, ``last``) per customer and month with a known stage."""
    staged = offers.where(F.col("send_ts").isNotNull() & F.col("customer_journey").isNotNull())
    month = F.trunc(F.to_date("send_ts"), "month").alias("month")
    last = F.max(F.struct("send_ts", "send_id", "customer_journey")).alias("last")
    return staged.groupBy("customer_id", month).agg(last).withColumn(
        "bucket", F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)).cast("int"))


def _latest(months: DataFrame) -> DataFrame:
    return months.groupBy("customer_id", "month").agg(F.max("last").alias("last"))


def transition_counts(months: DataFrame) -> DataFrame:
    """Customers per (``month``, ``from_stage``, ``to_stage``), and per active month with NULL stages."""
    stage = F.col("last.customer_journey")
    before = F.lag(stage).over(Window.partitionBy("customer_id").orderBy("month"))
    moves = months.select("month", before.alias("from_stage"), stage.alias("to_stage")).where("from_stage is not null")
    active = months.select("month", F.lit(None).cast("string"), F.lit(None).cast("string"))
    return moves.union(active).groupBy("month", "from_stage", "to_stage").agg(F.count(F.lit(1)).alias("customers"))


def start_journey_migration(offers: DataFrame, table_dir: str, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    spark = offers.sparkSession
    table = VersionedTable(spark, table_dir)

    def apply(batch: DataFrame, epoch: int) -> None:
        if table.is_committed(epoch):
            return
        months = f"{table_dir}/customer_months"
        # Without the hint every task writes a file for every bucket.
        (customer_months(batch).hint("rebalance", F.col("bucket"))
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{months}/epoch={epoch}"))
        stored, last = read_if_exists(spark, months), table.latest_epoch()
        new = stored.where(F.col("epoch") == epoch)
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]  # at most CUSTOMER_BUCKETS
        known = stored.where((F.col("epoch") <= F.lit(-1 if last is None else last)) & F.col("bucket").isin(touched))
        old = _latest(known.join(new.select("customer_id").distinct(), "customer_id", "left_semi"))
        change = transition_counts(_latest(old.unionByName(new.select(*old.columns)))).unionByName(
            transition_counts(old).withColumn("customers", -F.col("customers")))
        base = table.current()
        merged = change if base is None else base.unionByName(change)
        counts = merged.groupBy("month", "from_stage", "to_stage").agg(F.sum("customers").alias("customers"))
        table.commit(counts.where("customers <> 0"), epoch)

    writer = offers.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_migration_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly rates from the stored transition counts (months with any active customer)."""
    counts = VersionedTable(spark, table_dir).current()
    if counts is None:
        return spark.createDataFrame([], "month date, new_acquisition double, reactivation double, lapsed double")
    aggs = [F.sum(F.when(F.col("from_stage").isNull(), F.col("customers"))).alias("_active")]
    for name, src, dst in MIGRATIONS:
        aggs.append(F.coalesce(F.sum(F.when(F.col("from_stage") == src, F.col("customers"))), F.lit(0)).alias(f"_{name}_base"))
        aggs.append(F.coalesce(F.sum(F.when((F.col("from_stage") == src) & (F.col("to_stage") == dst),
                                            F.col("customers"))), F.lit(0)).alias(f"_{name}_moved"))
    per = counts.groupBy("month").agg(*aggs).where(F.col("_active") > 0)
    return per.select("month", *[pct(f"_{n}_moved", f"_{n}_base").alias(n) for n, _, _ in MIGRATIONS])
