"""Job outputs as Parquet tables that can be written again while earlier results are in use.

``<table>/runs/<id>`` holds one complete result and is never changed; ``<table>/published`` has an empty
file for each, named by the time at which it was completed. A result that a caller holds keeps
its files when the job runs again, and readers of the table see the latest complete one.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from offerscope.session import job_dir


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing. Damaged tables raise an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it names it."""
    named = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), named


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the new content of the table at ``path`` and return the stored result."""
    spark, run = df.sparkSession, uuid.uuid4().hex
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{path}/runs/{run}")
    files, done = _files(spark, f"{path}/published/{time.time_ns():020d}-{run}")
    files.create(done, False).close()
    return spark.read.parquet(f"{path}/runs/{run}")


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest result that :func:`write_table` completed at ``path``, if any."""
    files, published = _files(spark, f"{path}/published")
    if not files.exists(published):
        return None
    latest = max(entry.getPath().getName() for entry in files.listStatus(published))
    return spark.read.parquet(f"{path}/runs/{latest.partition('-')[2]}")


def output_path(spark: SparkSession, job: str, root: str, table: str, **options) -> str:
    """Where ``job`` run over the tables in ``root`` keeps ``table``; runs with other options have other tables."""
    given = {k: str(v) for k, v in sorted(options.items()) if v is not None}
    return f"{job_dir(spark, job, json.dumps([root, given]) if given else root)}/{table}"
