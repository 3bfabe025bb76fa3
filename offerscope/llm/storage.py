"""Intermediate tables of multi-step jobs, kept in the folder that the whole cluster shares.

A stored table ends the lineage: when an executor is lost, later steps read files again instead
of repeating earlier steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from offerscope.session import shared_dir

#: Settings while a table is written: shuffle files go once it is, and Python gets small batches of long texts.
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return the stored table.

    The shuffle files that were needed to make it are given back at once, so a job of many steps
    holds those of one step at a time.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    before = {name: spark.conf.get(name) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(table: DataFrame) -> None:
    """Remove a table that :func:`store` returned in this run, once nothing reads it any more."""
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.stored_at)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
