"""Where jobs keep what they write: a shared folder named by the cluster.

Jobs write their tables (lake, fact table, summary, rejects, stream
checkpoints) under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so written tables and checkpoints
survive the loss of any executor. Only a local session without the setting
gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set for local sessions if missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # Spark appends a per-application folder; keep the configured parent.
        configured = sc.getConf().get(CHECKPOINT_KEY, None)
        return configured or root
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="blotter-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/blotter-runs/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, keeping a cluster setting."""
    shared_root(spark)


def spread_rows(df):
    """Spread rows over the cluster's parallelism when a scan yields fewer tasks.

    Row-wise parsing of JSON and CSV text is CPU-bound; a table stored as one
    large row group would otherwise be parsed by one task. Inputs already
    split into enough partitions are returned unchanged, so large inputs
    take no extra shuffle.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
