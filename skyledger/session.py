"""Spark session settings the jobs rely on.

Adaptive query execution re-plans joins and coalesces shuffle partitions at
runtime and splits skewed join partitions; the jobs are written to let it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session (runtime-settable ones only)."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def local_session(app: str = "skyledger", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session for tests and trial runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's written tables, under the shared checkpoint folder.

    The cluster names its shared folder in ``spark.checkpoint.dir``; only when
    no folder is set and the session runs in local mode (a trial run) is a
    local one created and set.  On a cluster a machine-local folder would be
    invisible to the executors and lost with the machine, so it is refused.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="skyledger-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
