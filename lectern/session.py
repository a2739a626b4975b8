"""Session settings and helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job expects: adaptive execution re-plans joins and splits
# skewed partitions at run time, and times are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Listing pages reach Python in Arrow batches; whole HTML pages are large,
    # so a batch holds a few hundred rows rather than the default ten thousand.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}

# A dimension side is broadcast only when it holds at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(master: str | None = None, app_name: str = "lectern",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configured_dir(spark: SparkSession) -> str | None:
    """The cluster's shared folder from ``spark.checkpoint.dir``, or None."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        return None
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Jobs never fall back to a
    machine-local folder: a lost executor must be able to read what was
    written.
    """
    folder = configured_dir(spark)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job's intermediate output."""
    return f"{shared_dir(spark).rstrip('/')}/lectern-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The rows are persisted while the checkpoint is written, so the plan runs
    once rather than once to count and again to write.  Without a configured
    shared folder the DataFrame stays persisted instead and keeps its lineage;
    every job here is deterministic, so a lost partition is recomputed to the
    same rows.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if not configured_dir(df.sparkSession):
        return cached
    checkpointed = cached.checkpoint(eager=True)
    cached.unpersist()
    return checkpointed


def keep(df: DataFrame) -> DataFrame:
    """Persist a small intermediate table that several steps read.

    Unlike ``materialize`` the lineage stays: these tables are small and
    cheap to recompute, and the jobs are deterministic, so a lost partition
    comes back identical.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only if it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the plain
    DataFrame is returned and Spark shuffles (adaptive execution still turns
    the join into a broadcast at run time if the real size allows).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
