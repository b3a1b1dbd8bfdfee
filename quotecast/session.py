"""Session construction and the shared storage locations a job writes to."""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession

# Key under which a caller may name the root for stored outputs (models,
# prediction runs, evaluations, snapshots).  When it is unset, outputs go
# below the cluster's shared checkpoint folder.
OUTPUT_ROOT_CONF = "quotecast.output.root"

# Where streams keep their state.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Version of the partition layout of stored tables (upserted tables are
# partitioned by symbol bucket and period); raised whenever it changes.
STORAGE_LAYOUT = 3


def build_session(master: str | None = None, app_name: str = "quotecast",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    UTC session time keeps ``date`` casts of load and fetch times on the UTC
    calendar; adaptive execution coalesces small shuffles and splits skewed
    partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Checkpoints that cut a job's lineage are removed once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (every distinct feed row, every open poll and day)
        # grows with the data; RocksDB keeps it on local disk instead of the
        # executors' heap.  A restarted query keeps the provider it began with.
        STATE_STORE: ROCKSDB,
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut long lineages by writing there, and stored outputs that must
    outlive one application (histories, models, stream progress) live below
    it.  The setting is read from the session; when a checkpoint folder was
    only set on the context, Spark keeps the application's checkpoints in a
    sub-folder of the named one, and the named one is returned.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        app_dir = spark.sparkContext.getCheckpointDir()
        path = os.path.dirname(app_dir.rstrip("/")) if app_dir else None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return path


def output_root(spark: SparkSession, tables: str | None = None) -> str:
    """Root folder for stored outputs: the configured one, else a folder
    below the shared checkpoint directory.

    With ``tables`` (the root of the landed tables a job reads) the outputs
    of different data sets are kept apart.
    """
    base = spark.conf.get(OUTPUT_ROOT_CONF, None) or os.path.join(checkpoint_dir(spark),
                                                                  "quotecast-output")
    # Stored tables of an older partition layout are never read by code that
    # writes a newer one: each layout has its own folder.
    base = os.path.join(base, f"layout-{STORAGE_LAYOUT}")
    if tables:
        label = re.sub(r"[^A-Za-z0-9_.-]+", "_", tables.strip("/")) or "root"
        return os.path.join(base, label)
    return base
