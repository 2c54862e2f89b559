"""Session set-up and the shared folder for iteration state.

Iterative jobs (components, PageRank, Girvan-Newman) and materialized
intermediate tables write to the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster so
that a lost executor, or a restarted job, finds the state again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "graphreach", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution turned on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               # Streaming de-duplication and counts keep state for every key seen;
               # RocksDB keeps that state on local disk instead of the JVM heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It comes from ``spark.checkpoint.dir`` (or a directory already set on the
    context). Only a local session without one gets a fresh private folder;
    a cluster session without one is a configuration error, because a folder
    on one machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; iterative jobs keep their state there")
        configured = tempfile.mkdtemp(prefix="graphreach-ckpt-")
    sc.setCheckpointDir(configured)
    current = sc.getCheckpointDir() or configured
    return current.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/graphreach-state/{job}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def partitions_for(df: DataFrame, rows: int) -> int:
    """A number of shuffle partitions that grows with the table, so that each gets about ``rows`` of its rows at most."""
    return max(shuffle_partitions(df.sparkSession), -(-df.count() // rows))
