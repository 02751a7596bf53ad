"""Writing the log fact table in other formats and layouts, and reading it back.

All writers are distributed: every task writes its own files and the job commit
makes them visible at once, so an interrupted run leaves no half-visible copy
and a rerun with ``overwrite`` leaves exactly one complete copy.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.columns import utc_date
from logsift.schema import LOG_FIELDS, LOG_SCHEMA

# Microsecond ISO-8601 text with the offset written as Z for UTC.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

PARTITIONED_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField("event_date", T.DateType())])

# A copy of the fact table read back holds exactly the rows of the table.
FACT_TABLE_COPY_SQL = "SELECT * FROM request_log"
# The date-partitioned copy adds the UTC event date.
DATED_FACT_TABLE_COPY_SQL = (
    "SELECT *, CAST(timezone('UTC', \"timestamp\") AS DATE) AS event_date FROM request_log"
)


def write_parquet(logs: DataFrame, dst: str, *, compression: str | None = None) -> None:
    writer = logs.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(dst)


def convert_to_orc(logs: DataFrame, dst: str, *, compression: str | None = None) -> None:
    """Overwrite ``dst`` with an ORC copy of the fact table."""
    writer = logs.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.orc(dst)


def read_orc_logs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).orc(path)


def write_logs_json(logs: DataFrame, dst: str, num_files: int | None = 10) -> None:
    """Write the fact table as ``num_files`` gzipped JSON-lines files, or as many as it is read in when None.

    Null fields are omitted and timestamps are written in UTC with six fraction
    digits, so a read with ``read_logs_json_copy`` returns the rows unchanged.
    Rows are dealt to the files by their hash: a retried task writes the same rows
    again, and no task has to sort its rows for that.
    """
    rows = logs.select(*LOG_FIELDS)
    (
        (rows.repartition(num_files, *LOG_FIELDS) if num_files else rows)
        .write.mode("overwrite")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreNullFields", "true")
        .option("compression", "gzip")
        .json(dst)
    )


def read_logs_json_copy(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines logs written by ``write_logs_json`` with the fixed log schema."""
    return (
        spark.read.schema(LOG_SCHEMA)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("mode", "FAILFAST")
        .json(path)
    )


def with_event_date(logs: DataFrame) -> DataFrame:
    return logs.withColumn("event_date", utc_date("timestamp"))


def cluster_by_date(dated: DataFrame) -> DataFrame:
    """Range-partition rows by (event_date, timestamp, row hash) before a partitioned write.

    Each task then holds a contiguous slice of time and writes to one or two
    date folders, while a busy date is split over as many tasks as its size
    needs: the ranges come from a sample, and the row hash breaks ties among
    rows with equal timestamps (or none), so no date, and not even the
    null-date group, lands in a single task.
    """
    tiebreak = F.xxhash64(*LOG_FIELDS)
    return dated.repartitionByRange("event_date", "timestamp", tiebreak)


def write_partitioned(logs: DataFrame, dst: str, *, compression: str = "zstd", mode: str = "overwrite") -> None:
    """Store the logs partitioned by UTC event date with the given codec.

    Rows without a timestamp go to the null-date partition. Overwrite is
    dynamic: only the dates present in ``logs`` are replaced.
    """
    dated = with_event_date(logs.select(*LOG_FIELDS))
    (
        cluster_by_date(dated)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy("event_date")
        .parquet(dst)
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files under ``path``.

    The binary-file source lists files in parallel and, as only ``length`` is
    selected, never reads their contents. Hidden and underscore files (commit
    markers, checksums) are not data files and are not listed.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return int(listing.select(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


@dataclass
class FormatCopy:
    format: str
    row_count: int
    size_bytes: int
    read_seconds: float
    checksum: int


def _scan(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    if fmt == "json":
        return read_logs_json_copy(spark, path)
    if fmt == "orc":
        return read_orc_logs(spark, path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _measure(spark: SparkSession, fmt: str, path: str) -> FormatCopy:
    df = _scan(spark, fmt, path)
    # A checksum over every column forces every value to be decoded, and lets the
    # copies be compared with each other.
    start = time.perf_counter()
    row_hash = F.pmod(F.xxhash64(*LOG_FIELDS), F.lit(2_147_483_647))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h")).first()
    elapsed = time.perf_counter() - start
    return FormatCopy(fmt, int(row["n"]), stored_bytes(spark, path), elapsed, int(row["h"] or 0))


def compare_formats(spark: SparkSession, logs: DataFrame, base: str) -> tuple[DataFrame, list[FormatCopy]]:
    """Write one JSON, Parquet and ORC copy of ``logs`` below ``base``, all compressed, and compare them.

    Returns one row per format (rows read back, stored bytes, saving against
    JSON, full-scan seconds and rows per second) and the raw measurements,
    whose checksums must agree across formats.
    """
    paths = {"json": f"{base}/json", "parquet": f"{base}/parquet", "orc": f"{base}/orc"}
    write_logs_json(logs, paths["json"], num_files=None)
    write_parquet(logs, paths["parquet"])
    convert_to_orc(logs, paths["orc"])
    copies = [_measure(spark, fmt, path) for fmt, path in paths.items()]
    json_bytes = copies[0].size_bytes
    rows = [
        (
            c.format,
            c.row_count,
            c.size_bytes,
            (1.0 - c.size_bytes / json_bytes) * 100.0 if json_bytes else None,
            c.read_seconds,
            c.row_count / c.read_seconds if c.read_seconds > 0 else None,
        )
        for c in copies
    ]
    schema = (
        "format string, row_count bigint, size_bytes bigint, saving_pct double, "
        "read_seconds double, rows_per_second double"
    )
    return spark.createDataFrame(rows, schema), copies
