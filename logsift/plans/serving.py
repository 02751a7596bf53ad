"""Report publishing jobs: write the five standard reports, turn them into serving
cells, merge the cells into the serving store, and read the store back for the
dashboard.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import serving as sv
from logsift.operators import serving_audit
from logsift.session import use_utc, work_dir
from logsift.sources.tables import read_named, read_request_log

REPORT_COLUMNS = [
    ("request_count", "bigint"),
    ("avg_response_time", "double"),
    ("p95_response_time", "int"),
    ("p99_response_time", "int"),
    ("error_count", "bigint"),
    ("error_rate", "double"),
]


def _logs(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_request_log(spark, base)


def _versions(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_named(spark, base, "serving_cells")


def write_reports(reports: dict[str, DataFrame], dst: str, parallel: int = 5) -> dict[str, str]:
    """Overwrite one folder per report under ``dst``; the hourly report is stored in hour order.

    The reports are independent Spark jobs, so they are submitted from
    ``parallel`` threads at once and share the cluster instead of queueing.
    """

    def write(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        path = f"{dst}/{name}"
        if name == "hourly_traffic":
            df = df.orderBy(F.col("hour").asc_nulls_last()).coalesce(1)
        df.write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(write, reports.items()))


def long_report_rows(name: str, report: DataFrame) -> DataFrame:
    """A report in the common long shape: report, group_key and every measure column."""
    table = sv.BY_REPORT[name]
    renamed = report.withColumnRenamed("total_requests", "request_count")
    cols = [F.lit(name).alias("report"), F.col(table.key).cast("string").alias("group_key")]
    for col, typ in REPORT_COLUMNS:
        cols.append((F.col(col) if col in renamed.columns else F.lit(None)).cast(typ).alias(col))
    return renamed.select(*cols)


def write_analysis_reports(spark: SparkSession, base: str) -> DataFrame:
    """Write the five reports to their folders and return them, read back, in one long table."""
    dst = work_dir(spark, "reports")
    paths = write_reports(sv.standard_reports(_logs(spark, base)), dst)
    frames = [long_report_rows(name, spark.read.parquet(path)) for name, path in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def serving_row_keys(spark: SparkSession, base: str) -> DataFrame:
    return sv.serving_row_keys(sv.standard_reports(_logs(spark, base)))


def report_cells(spark: SparkSession, base: str) -> DataFrame:
    return sv.report_cells(sv.standard_reports(_logs(spark, base)))


def _store_from_export(spark: SparkSession, base: str) -> sv.ServingStore:
    store = sv.ServingStore(spark, work_dir(spark, "serving_store"))
    store.ensure_tables()
    store.load_export(_versions(spark, base))
    return store


def publish_cells_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Upsert fresh report cells into every serving table; old cells of other keys stay."""
    store = _store_from_export(spark, base)
    store.publish(sv.report_cells(sv.standard_reports(_logs(spark, base))), replaced=frozenset())
    return store.current()


def publish_cells_replace(spark: SparkSession, base: str) -> DataFrame:
    """Replace every serving table that gets fresh cells by those cells."""
    store = _store_from_export(spark, base)
    store.publish(sv.report_cells(sv.standard_reports(_logs(spark, base))), upsert=False)
    return store.current()


def publish_serving_tables(spark: SparkSession, base: str) -> DataFrame:
    """The full publish: create missing tables, replace top_users, upsert the other four."""
    store = _store_from_export(spark, base)
    store.publish(sv.report_cells(sv.standard_reports(_logs(spark, base))), replaced=frozenset({"top_users"}))
    return store.current()


def scan_cells(spark: SparkSession, base: str) -> DataFrame:
    return sv.scan_cells(sv.current_cells(_versions(spark, base)))


def scan_top_users_cells(spark: SparkSession, base: str) -> DataFrame:
    return sv.scan_top_users(sv.current_cells(_versions(spark, base)))


def dashboard_overview(spark: SparkSession, base: str) -> DataFrame:
    return sv.dashboard_overview(sv.current_cells(_versions(spark, base)))


def audit_serving_tables(spark: SparkSession, base: str) -> DataFrame:
    """Every published or due cell, and whether the published tables still agree with the log."""
    return serving_audit.audit_cells(sv.current_cells(_versions(spark, base)), _logs(spark, base))
