"""Session defaults and lineage cutting.

Iterative jobs (reachability, PageRank, components) cut their lineage each
round by checkpointing into the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage on a cluster;
only a local-mode session may fall back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job in the package: adaptive execution re-plans
# joins and coalesces partitions at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "stockwave", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (shared
    storage); a machine-local folder would not survive the loss of an
    executor, so its absence is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared "
            "checkpoint folder on a cluster")
    folder = tempfile.mkdtemp(prefix="stockwave-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/stockwave-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, partitioned: bool = False) -> DataFrame:
    """Materialise ``df`` reliably and return a DataFrame with no lineage.

    The frame is written to the shared checkpoint folder.  Writing it runs the
    plan a second time, but only from the shuffle files the first run left,
    so frames that end in a shuffle (a repartition or an aggregation) are not
    recomputed; this measured cheaper than caching them first.

    With ``partitioned``, the returned frame keeps the partitioning and order of
    ``df``, so a join on the same keys in the next round neither shuffles nor
    sorts it.  Spark forgets both for adaptive plans, so this plan isn't adaptive.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if not partitioned:
        return df.checkpoint(eager=True)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it again.

    Unlike ``cut_lineage`` this runs the plan once, and later steps know the
    table's size and its columns' ranges.  Values that depend on how rows were
    dealt to tasks are fixed from here on.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
