"""Data quality: rule checks with quarantine, exact de-duplication, and merging
late-landed records into the date-partitioned fact table without repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logsift.functions.columns import count_rows, is_ipv4
from logsift.schema import LOG_FIELDS
from logsift.sources.formats import cluster_by_date, read_partitioned, with_event_date
from logsift.sources.json_lines import field_types

# Rule names in the order they are reported.
RULES = [
    "null_timestamp",
    "bad_level",
    "null_user",
    "bad_ip",
    "bad_latency",
    "bad_status",
    "missing_dimension",
]

VALID_LEVELS = ["INFO", "WARN", "ERROR"]


def _rule_breaks() -> list:
    c = F.col
    return [
        c("timestamp").isNull(),
        ~F.coalesce(c("level").isin(VALID_LEVELS), F.lit(False)),
        c("user_id").isNull(),
        ~is_ipv4("ip"),
        c("response_time").isNull() | (c("response_time") < 0),
        c("status_code").isNull() | ~c("status_code").between(100, 599),
        c("service").isNull() | c("endpoint").isNull() | c("region").isNull(),
    ]


def validate(logs: DataFrame) -> DataFrame:
    """Every row with ``reasons`` (the rules it breaks, in rule order) and ``valid``."""
    flagged = [F.when(cond, F.lit(name)) for name, cond in zip(RULES, _rule_breaks())]
    reasons = F.array_compact(F.array(*flagged))
    return logs.select(*LOG_FIELDS, reasons.alias("reasons")).select(
        *LOG_FIELDS, (F.size("reasons") == 0).alias("valid"), "reasons"
    )


VALIDATE_AND_QUARANTINE_LOGS_SQL = """
SELECT * EXCLUDE (reasons), len(reasons) = 0 AS valid, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' END,
      CASE WHEN level IS NULL OR level NOT IN ('INFO', 'WARN', 'ERROR') THEN 'bad_level' END,
      CASE WHEN user_id IS NULL THEN 'null_user' END,
      CASE WHEN ip IS NULL OR NOT regexp_full_match(ip,
          '(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])')
          THEN 'bad_ip' END,
      CASE WHEN response_time IS NULL OR response_time < 0 THEN 'bad_latency' END,
      CASE WHEN status_code IS NULL OR status_code NOT BETWEEN 100 AND 599 THEN 'bad_status' END,
      CASE WHEN service IS NULL OR endpoint IS NULL OR region IS NULL THEN 'missing_dimension' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM request_log) t
"""


def write_validated(validated: DataFrame, dst: str) -> None:
    """Store checked rows: ``valid=true`` is the clean table, ``valid=false`` the quarantine with its reasons.

    Each is written by itself, since a write into both at once sorts all rows of a task first.
    """
    for valid in (True, False):
        rows = validated.where(F.col("valid") == valid).drop("valid")
        rows.write.mode("overwrite").parquet(f"{dst}/valid={str(valid).lower()}")


def read_validated(spark: SparkSession, path: str) -> DataFrame:
    """All checked rows; the partition value ``valid`` is read back as a boolean."""
    checked = spark.read.parquet(path)
    return checked.select(*LOG_FIELDS, F.col("valid").cast("boolean").alias("valid"), "reasons")


def clean_rows(spark: SparkSession, path: str) -> DataFrame:
    return read_validated(spark, path).where(F.col("valid")).select(*LOG_FIELDS)


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    return read_validated(spark, path).where(~F.col("valid")).select(*LOG_FIELDS, "reasons")


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rows breaking each rule (a row breaking several rules counts for each)."""
    return quarantine.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(count_rows().alias("rows"))


def dedupe(logs: DataFrame) -> DataFrame:
    """One row per distinct record (all twelve fields, nulls equal) with its number of copies.

    Few records repeat, so they are spread by their hash before they are counted: each
    task then counts a small part of them in memory. A record repeated millions of
    times takes up one entry there.
    """
    return logs.repartition(*LOG_FIELDS).groupBy(*LOG_FIELDS).agg(count_rows().alias("copies"))


DEDUPE_REQUEST_LOG_SQL = "SELECT *, count(*) AS copies FROM request_log GROUP BY ALL"


def merge_new_records(spark: SparkSession, table_path: str, new_records: DataFrame) -> int:
    """Append to the date-partitioned fact table the records it does not hold yet.

    ``new_records`` are typed log rows. Repeats among them collapse to one, and a
    record equal in all twelve fields (nulls equal) to a stored one is skipped;
    the set difference is a null-safe anti join that includes the event date,
    and only the stored partitions of the dates the new records carry are read
    (the dates are a short list, one per calendar day). Only those partitions
    receive new files, and merging the same records again adds nothing.
    Returns the number of rows added.
    """
    incoming = with_event_date(new_records.select(*LOG_FIELDS))
    days = [r["event_date"] for r in incoming.select("event_date").distinct().collect()]
    wanted = F.col("event_date").isin([d for d in days if d is not None])
    if None in days:
        wanted = wanted | F.col("event_date").isNull()
    existing = read_partitioned(spark, table_path).where(wanted)
    fresh = incoming.subtract(existing)
    added = Observation("merged")
    (
        # Observed after the range partitioning, whose sampling pass would count rows again.
        cluster_by_date(fresh)
        .observe(added, count_rows().alias("rows"))
        .write.mode("append")
        .option("compression", "zstd")
        .partitionBy("event_date")
        .parquet(table_path)
    )
    return int(added.get["rows"])


def landed_field_drift(lines: DataFrame) -> DataFrame:
    """Which keys and JSON types landed lines carry, how often, in how many files and since when.

    A line listed more than once (same file and line number) counts once. Lines that
    are not JSON objects are left out. ``in_schema`` tells keys that the log schema
    keeps from those it drops.
    """
    unique = lines.dropDuplicates(["file_name", "line_no"])
    fields = unique.select("file_name", "landed_at", F.inline(field_types(F.col("line"))))
    # Counting per file first keeps the number of files exact without a set of names.
    per_file = fields.groupBy("field", "json_type", "file_name").agg(
        count_rows().alias("lines"), F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
    )
    return per_file.groupBy("field", "json_type").agg(
        F.first(F.col("field").isin(LOG_FIELDS)).alias("in_schema"),
        F.sum("lines").alias("lines"),
        F.count("file_name").alias("files"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
    ).select("field", "json_type", "in_schema", "lines", "files", "first_landed_at", "last_landed_at")
