"""Ingest and storage jobs: parse landed lines, convert and copy the fact table,
land raw files, check quality, and merge late records.

Jobs that write take their output folder below the shared work folder
(``logsift.session.work_dir``) and return the written data read back, so the
result is what a downstream reader would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import backfill, erasure, intake, quality, sharing
from logsift.operators.serving import current_cells
from logsift.session import use_utc, work_dir
from logsift.sources import formats, landing
from logsift.sources.json_lines import parse_lines
from logsift.sources.tables import read_named, read_request_log, table_path
from logsift.sources.warehouse import Warehouse


def _lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_named(spark, base, "log_lines")


def _logs(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_request_log(spark, base)


def parse_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every non-blank landed line parsed, with its file, line number and a well-formed flag."""
    return parse_lines(_lines(spark, base), keep=["file_name", "line_no"], well_formed=True)


def parse_log_lines_typed(spark: SparkSession, base: str) -> DataFrame:
    """As ``parse_log_lines`` with warn_detail as a list of phrases."""
    return parse_lines(_lines(spark, base), keep=["file_name", "line_no"], well_formed=True, phrases=True)


def convert_logs_to_parquet(spark: SparkSession, base: str) -> DataFrame:
    """Parse every landed line and overwrite the typed Parquet fact table; return it read back."""
    dst = work_dir(spark, "fact_table")
    landing.convert_landed_lines(_lines(spark, base), dst)
    return spark.read.parquet(dst)


def file_manifest(spark: SparkSession, base: str) -> DataFrame:
    return landing.file_manifest(_lines(spark, base))


def land_raw_logs(spark: SparkSession, base: str) -> DataFrame:
    """Land every file unparsed into a raw zone partitioned by source file; return the zone."""
    dst = work_dir(spark, "raw_zone")
    landing.land_raw_logs(_lines(spark, base), dst)
    return landing.read_raw_zone(spark, dst)


def export_logs_json(spark: SparkSession, base: str) -> DataFrame:
    """Write the fact table as 10 JSON-lines files and read them back with the log schema."""
    dst = work_dir(spark, "json_export")
    formats.write_logs_json(_logs(spark, base), dst, num_files=10)
    return formats.read_logs_json_copy(spark, dst)


def convert_logs_to_orc(spark: SparkSession, base: str) -> DataFrame:
    dst = work_dir(spark, "orc_copy")
    formats.convert_to_orc(_logs(spark, base), dst)
    return formats.read_orc_logs(spark, dst)


def compare_formats(spark: SparkSession, base: str) -> DataFrame:
    result, _ = formats.compare_formats(spark, _logs(spark, base), work_dir(spark, "format_copies"))
    return result


def write_partitioned_logs(spark: SparkSession, base: str) -> DataFrame:
    """Store the fact table partitioned by event date (zstd) and read it back."""
    dst = work_dir(spark, "partitioned_logs")
    formats.write_partitioned(_logs(spark, base), dst, compression="zstd")
    return formats.read_partitioned(spark, dst)


def dedupe_request_log(spark: SparkSession, base: str) -> DataFrame:
    """Write the de-duplicated fact table with copy counts and read it back."""
    dst = work_dir(spark, "deduped_logs")
    quality.dedupe(_logs(spark, base)).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def validate_and_quarantine_logs(spark: SparkSession, base: str) -> DataFrame:
    """Check every row; store clean and quarantined rows and, beside them, the rows per broken rule; return all rows."""
    dst = work_dir(spark, "validated_logs")
    quality.write_validated(quality.validate(_logs(spark, base)), dst)
    quality.reason_counts(quality.quarantined_rows(spark, dst)).write.parquet(f"{dst}-reasons")
    return quality.read_validated(spark, dst)


def merge_late_logs(spark: SparkSession, base: str) -> DataFrame:
    """Store the fact table by event date, merge the parsed landed lines into it, return the table."""
    table = work_dir(spark, "fact_by_date")
    formats.write_partitioned(_logs(spark, base), table)
    new_records = parse_lines(_lines(spark, base))
    quality.merge_new_records(spark, table, new_records)
    return formats.read_partitioned(spark, table)


def landed_field_drift(spark: SparkSession, base: str) -> DataFrame:
    return quality.landed_field_drift(_lines(spark, base))


def nightly_log_run(spark: SparkSession, base: str) -> DataFrame:
    """Take in all landed lines end to end; per landed file, what became of its lines."""
    use_utc(spark)
    warehouse = Warehouse(spark, work_dir(spark, "nightly"))
    warehouse.adopt("request_log", table_path(base, "request_log"))
    warehouse.write("start", {"serving_cells": current_cells(read_named(spark, base, "serving_cells"))})
    warehouse.switch("start", replace=["serving_cells"])
    return intake.take_in_lines(warehouse, _lines(spark, base), "first night")


def erase_user_logs(spark: SparkSession, base: str, user_ids: tuple[int, ...] = (42,)) -> DataFrame:
    """Erase users from the fact table, the landed lines and the published cells; rows removed per store."""
    use_utc(spark)
    warehouse = Warehouse(spark, work_dir(spark, "erasure"))
    for table in ("request_log", "log_lines", "serving_cells"):
        warehouse.adopt(table, table_path(base, table))
    return erasure.erase_users(warehouse, user_ids, "erasure")


def landing_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of lines that the edge proxies sent but that never arrived."""
    use_utc(spark)
    return landing.landing_gaps(read_named(spark, base, "edge_requests"))


def backfill_days(
    spark: SparkSession, base: str, first_day: dt.date = dt.date(2026, 3, 3), last_day: dt.date = dt.date(2026, 3, 9)
) -> DataFrame:
    """Rebuild days of the fact table from the landed lines and refresh the reports; lines and rows per day."""
    use_utc(spark)
    warehouse = Warehouse(spark, work_dir(spark, "backfill"))
    warehouse.adopt("request_log", table_path(base, "request_log"))
    return backfill.backfill_days(warehouse, _lines(spark, base), first_day, last_day, "backfill")


def share_anonymized_logs(spark: SparkSession, base: str, key_path: str | None = None) -> DataFrame:
    """Write a copy of the log for outsiders and return it.

    Copies made with the same stored key have the same user tokens. Without a key path, a
    new key is made for this copy and kept apart from it.
    """
    if key_path is None:
        key_path = work_dir(spark, "token_keys")
        sharing.new_key(spark, key_path)
    dst = work_dir(spark, "shared_logs")
    sharing.share_logs(_logs(spark, base), key_path, dst)
    return spark.read.parquet(dst)
