"""Streaming sources: landed log lines, and the parsed fact table they feed.

Landed lines arrive as Parquet files of ``(file_name, line_no, landed_at,
line)`` rows in a landing folder; the file source picks up new files in
modification-time order, i.e. landing order. ``max_files_per_trigger`` bounds
the size of one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logsift.schema import LANDED_LINE_SCHEMA, LOG_SCHEMA

# The parsed, de-duplicated fact rows written by the ingest stream.
INGESTED_SCHEMA = T.StructType(
    LOG_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def landed_lines(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines from the Parquet files under ``path``."""
    return _reader(spark, max_files_per_trigger).schema(LANDED_LINE_SCHEMA).parquet(path)


def ingested_events(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the parsed fact rows committed by the ingest stream at ``path``.

    The ingest stream writes through the exactly-once file sink, whose commit
    log this source follows, so every committed row is read once.
    """
    return _reader(spark, max_files_per_trigger).schema(INGESTED_SCHEMA).parquet(path)
