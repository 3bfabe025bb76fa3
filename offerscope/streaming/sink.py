"""Small tables versioned by micro-batch id, for idempotent ``foreachBatch`` sinks.

``<dir>/v=<epoch>`` holds the full table as of micro-batch ``epoch``; ``<dir>/_commits`` lists
committed epochs. Appending to the commit list is the commit point. A replayed epoch that is
already committed is skipped; one that is not is rebuilt from the latest committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.plans.storage import read_if_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame | None:
        return read_if_exists(self.spark, f"{self.path}/_commits")

    def latest_epoch(self) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        row = commits.agg(F.max("epoch").alias("e")).first()
        return None if row["e"] is None else int(row["e"])

    def is_committed(self, epoch: int) -> bool:
        commits = self._commits()
        return commits is not None and commits.where(F.col("epoch") == epoch).limit(1).count() > 0

    def current(self) -> DataFrame | None:
        epoch = self.latest_epoch()
        return None if epoch is None else self.spark.read.parquet(f"{self.path}/v={epoch}")

    def commit(self, table: DataFrame, epoch: int) -> None:
        table.write.mode("overwrite").parquet(f"{self.path}/v={epoch}")
        self.spark.createDataFrame([(int(epoch),)], "epoch bigint").write.mode("append").parquet(f"{self.path}/_commits")

    def upsert(self, changes: DataFrame, keys: list[str], epoch: int) -> None:
        """Replace the rows whose ``keys`` appear in ``changes`` (full new values, one row per key) and commit."""
        if self.is_committed(epoch):
            return
        base = self.current()
        if base is None:
            return self.commit(changes, epoch)
        # Grouping reads ``changes`` once and brings no rows to Spark's driver, as an anti join would.
        row = F.struct(*[F.col(c) for c in changes.columns])
        ranked = base.select(row.alias("_row"), F.lit(0).alias("_new")).unionByName(changes.select(row.alias("_row"), F.lit(1).alias("_new")))
        newest = ranked.groupBy(*[F.col("_row")[k] for k in keys]).agg(F.max_by("_row", "_new").alias("_row"))
        self.commit(newest.select("_row.*"), epoch)
