"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "offerscope", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library is tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, skew-join splitting is on,
    the session time zone is UTC and the web UI is off. Cluster deployments pass their own
    master and a larger ``shuffle_partitions``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``, for intermediate tables.

    When the setting is absent and Spark runs in local mode, a fresh folder is made and
    registered as the checkpoint directory. On a cluster the setting is required, because a
    machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    path = tempfile.mkdtemp(prefix="offerscope-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job's tables over one input, the same in every application.

    Tables are kept in the folder named by ``spark.offerscope.output.dir``, or in the shared
    folder if that is not set. ``source`` is taken as it is written, so a URI names the same input
    whatever the working directory.
    """
    base = spark.conf.get("spark.offerscope.output.dir", None) or shared_dir(spark)
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/offerscope/{job}/{tag}"
