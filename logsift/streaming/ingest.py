"""Continuous ingest of landed log lines into the typed fact table.

The ingest stream is the only place landed lines are parsed and de-duplicated:

* blank lines are dropped and every other line is parsed exactly like the
  batch conversion (``logsift.sources.json_lines``);
* a line listed more than once (same file and line number) is kept once. Files may
  arrive in any order, so the keys of all lines stay in the state store on executor
  disk: no line is ever taken for late and dropped;
* rows go to Parquet through the file sink, whose commit log together with the
  query checkpoint makes every line land exactly once across restarts.

Windowed jobs then read the ingested table as a stream and never see a repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.schema import LOG_FIELDS
from logsift.sources.json_lines import is_blank, parse_lines
from logsift.streaming import sinks
from logsift.streaming.sources import landed_lines


def parse_landed(lines: DataFrame) -> DataFrame:
    """Parsed rows of a landed-line stream, each (file_name, line_no) once."""
    unique = lines.dropDuplicates(["file_name", "line_no"])
    return parse_lines(unique, keep=["file_name", "line_no", "landed_at"]).select(
        *LOG_FIELDS, "file_name", "line_no", "landed_at"
    )


def ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Ingest landed lines from ``landing`` into the Parquet fact table at ``table``."""
    sinks.use_rocksdb_state(spark)
    parsed = parse_landed(landed_lines(spark, landing, max_files_per_trigger=max_files_per_trigger))
    return sinks.write_files(
        parsed, table, checkpoint, available_now=available_now, processing_time=processing_time
    )


def first_copies(lines: DataFrame) -> DataFrame:
    """Per distinct non-blank line text, its earliest copy (landed_at, file_name, line_no).

    Duplicates are judged over the whole stream, so the state holds every
    distinct line; it lives in the RocksDB state store on executor disk. Each
    update is the best copy seen so far, so the latest row per line is final.
    """
    best = F.min(F.struct("landed_at", "file_name", "line_no"))
    return (
        lines.where(~is_blank("line"))
        .groupBy("line")
        .agg(best.alias("_first"))
        .select("_first.file_name", "_first.line_no", "_first.landed_at", "line")
    )


def dedupe_lines(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Pass each distinct landed line on once, into a changelog keyed by line text."""
    sinks.use_rocksdb_state(spark)
    updates = first_copies(landed_lines(spark, landing, max_files_per_trigger=max_files_per_trigger))
    return sinks.write_changelog(
        updates, sink, checkpoint, available_now=available_now, processing_time=processing_time
    )


def distinct_lines_view(spark: SparkSession, sink: str) -> DataFrame:
    return sinks.read_changelog(spark, sink, ["line"]).select("file_name", "line_no", "landed_at", "line")
