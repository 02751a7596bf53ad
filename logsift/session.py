"""Session settings and the shared work folder.

Jobs that materialise intermediate tables (format copies, index tables, serving
snapshots, streaming sinks) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a cluster, so a
table written there survives the loss of any executor. Only when the setting is
absent (a laptop or a unit test) is a private temporary folder created and
registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, as every report is defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, created locally only when unset."""
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = tempfile.mkdtemp(prefix="logsift-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/logsift/{job}/{uuid.uuid4().hex}"


def cluster_settings(input_bytes: int, *, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Spark settings sized for a run over ``input_bytes`` of compressed input.

    Scan splits and shuffle partitions aim at ``target_partition_bytes`` each, so
    a task's data fits comfortably in executor memory; adaptive execution then
    merges small shuffle partitions, splits skewed ones and turns joins with a
    measured small side into broadcasts. Streaming state lives in RocksDB on
    executor disk rather than on the JVM heap. Pass the result to
    ``SparkSession.builder.config(map=...)``.
    """
    # Aggregations over columnar input shuffle far less than they scan; one shuffle
    # partition per split is a generous upper bound that adaptive execution trims.
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024**2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024**2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
