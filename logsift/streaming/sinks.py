"""Streaming sinks and how a bounded run is driven.

Every micro-batch writes its rows to a changelog table, partitioned by batch id.
A retried batch overwrites exactly its own partition, so with the query checkpoint
the changelog is exactly-once across failures and restarts.

A changelog holds either partial results (``Summary``), which are added up when it is
read, or changed rows, of which the latest per key counts; of those, rows flagged as
deleted (tombstones) remove their key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE = "spark.sql.streaming.stateStore"


@dataclass(frozen=True)
class Summary:
    """An aggregation made from partial results, one set per micro-batch.

    ``of`` summarizes the rows of a batch; rows with the same ``key`` are later combined
    column by column. No state is kept between batches and nothing depends on the order
    of rows, so no row is ever too late, and a wrong timestamp harms no other row.
    """

    of: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    combine: Mapping[str, Callable[[str], Column]]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed), not in executor heap.

    A micro-batch checkpoints only what it changed; full copies are made in the background.
    Keys are not counted, which would take another lookup for each row.
    """
    spark.conf.set(f"{_STATE_STORE}.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set(f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set(f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows", "false")


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def write_changelog(
    updates: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    summary: Summary | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run ``updates`` into a batch-partitioned changelog at ``sink``.

    With ``summary`` they are plain rows, summarized batch by batch; without, they come
    from an update-mode aggregation and are written as they are. With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running on ``processing_time`` and the handle is returned.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = summary.of(batch) if summary else batch
        rows.write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}")

    writer = updates.writeStream.outputMode("append" if summary else "update").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, processing_time)


def write_files(
    rows: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream to Parquet files at ``sink`` through the exactly-once file sink."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(writer, checkpoint, available_now, processing_time)


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col("_row").getField(c).alias(c) for c in (*values, BATCH)])


def _combined(rows: DataFrame, summary: Summary) -> DataFrame:
    columns = [how(name).alias(name) for name, how in summary.combine.items()]
    return rows.groupBy(*summary.key).agg(*columns, F.max(BATCH).alias(BATCH))


def _log_rows(spark: SparkSession, sink: str, compacted: str | None) -> DataFrame:
    log = spark.read.parquet(sink)
    if compacted is None:
        return log
    base = spark.read.parquet(compacted)
    # One number: the last batch folded into the compacted table. As a literal it
    # prunes the changelog to the newer batch folders.
    through = base.agg(F.max(BATCH)).first()[0]
    newer = log.where(F.col(BATCH) > F.lit(through)) if through is not None else log
    return base.unionByName(newer.select(*base.columns))


def read_changelog(
    spark: SparkSession, sink: str, keys: Sequence[str], deleted: str | None = None, compacted: str | None = None
) -> DataFrame:
    """The current rows of a changelog: per key, the row of the latest batch.

    A null key is a key of its own. With ``deleted`` naming a boolean column,
    keys whose latest row is a tombstone are dropped. With ``compacted`` naming
    a table written by ``compact_changelog``, only batches after it are read.
    """
    out = _latest(_log_rows(spark, sink, compacted), keys).drop(BATCH)
    if deleted:
        out = out.where(~F.col(deleted)).drop(deleted)
    return out


def read_summary(spark: SparkSession, sink: str, summary: Summary, compacted: str | None = None) -> DataFrame:
    """The current results of a summary: all partial results combined.

    With ``compacted`` naming a table written by ``compact_summary``, only batches after
    it are read from the changelog.
    """
    return _combined(_log_rows(spark, sink, compacted), summary).drop(BATCH)


def compact_summary(spark: SparkSession, sink: str, summary: Summary, dst: str, previous: str | None = None) -> None:
    """Fold a summary's changelog (and an earlier compaction) into one row per key at ``dst``, a new folder."""
    _combined(_log_rows(spark, sink, previous), summary).write.mode("errorifexists").parquet(dst)


def compact_changelog(
    spark: SparkSession, sink: str, keys: Sequence[str], dst: str, previous: str | None = None
) -> None:
    """Fold a changelog (and an earlier compaction) into one row per key at ``dst``.

    Each row keeps the batch id it came from, so readers of ``dst`` skip every
    batch folder it already covers. ``dst`` must be a new folder; the changelog
    itself is left untouched.
    """
    _latest(_log_rows(spark, sink, previous), keys).write.mode("errorifexists").parquet(dst)
