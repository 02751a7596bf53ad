"""Publishing reports as key-value serving tables, and reading them back.

A serving table is a set of cells ``(table_name, row_key, family, qualifier,
value)``, all text, one per report row and report column. Row keys are the
group value as text (``None`` for null), ``hour_<h>`` for the hourly report and
``user_<rank>_<user_id>`` for the ranked users. A store keeps several versions
of a cell; the current one is the latest ``written_at``.

Every step is a DataFrame transformation: ``unpivot`` turns report rows into
cells, a grouped ``max_by`` picks current versions, anti joins merge new cells
into old ones, and a conditional aggregation pivots cells back into rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.operators.reports import (
    hourly_traffic,
    rank_users,
    region_traffic,
    response_time_metrics,
    service_errors,
    top_users,
)
from logsift.schema import CELL_COLUMNS, CELL_KEY

NULL_TEXT = "None"


@dataclass(frozen=True)
class ServingTable:
    """Where one report is published: table name, column family and group column."""

    report: str
    table_name: str
    family: str
    key: str


# The five published reports: report folder, serving table, column family, group column.
SERVING_TABLES = [
    ServingTable("response_time_metrics", "response_metrics", "metrics", "endpoint"),
    ServingTable("service_errors", "service_errors", "stats", "service"),
    ServingTable("region_traffic", "region_traffic", "traffic", "region"),
    ServingTable("hourly_traffic", "hourly_traffic", "traffic", "hour"),
    ServingTable("top_users", "top_users", "user", "user_id"),
]
BY_REPORT = {t.report: t for t in SERVING_TABLES}
BY_TABLE = {t.table_name: t for t in SERVING_TABLES}

# A decimal or scientific-notation number, e.g. 12, -3.5, 1.2345E+02.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def standard_reports(logs: DataFrame, top_n: int = 100) -> dict[str, DataFrame]:
    """The five published reports over the log table, keyed by report name."""
    return {
        "response_time_metrics": response_time_metrics(logs),
        "service_errors": service_errors(logs),
        "region_traffic": region_traffic(logs),
        "hourly_traffic": hourly_traffic(logs),
        "top_users": top_users(logs, top_n),
    }


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def with_row_key(report: DataFrame, table: ServingTable) -> DataFrame:
    """Add ``row_key`` (and ``rank`` for ranked users) to a report's rows."""
    if table.report == "top_users":
        ranked = rank_users(report)
        key = F.concat(F.lit("user_"), F.col("rank").cast("string"), F.lit("_"), _text("user_id"))
        return ranked.withColumn("row_key", key)
    if table.report == "hourly_traffic":
        return report.withColumn("row_key", F.concat(F.lit("hour_"), _text("hour")))
    return report.withColumn("row_key", _text(table.key))


def to_cells(report: DataFrame, table: ServingTable) -> DataFrame:
    """One text cell per report row and column other than the group column."""
    keyed = with_row_key(report, table)
    qualifiers = [c for c in keyed.columns if c not in (table.key, "row_key")]
    as_text = keyed.select("row_key", *[F.col(c).cast("string").alias(c) for c in qualifiers])
    cells = as_text.unpivot(["row_key"], qualifiers, "qualifier", "value")
    return cells.select(
        F.lit(table.table_name).alias("table_name"), "row_key", F.lit(table.family).alias("family"), "qualifier", "value"
    )


def report_cells(reports: dict[str, DataFrame]) -> DataFrame:
    """All cells of all given reports, ready to publish."""
    frames = [to_cells(df, BY_REPORT[name]) for name, df in reports.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def serving_row_keys(reports: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key) of every report row."""
    frames = [
        with_row_key(df, BY_REPORT[name]).select(F.lit(BY_REPORT[name].table_name).alias("table_name"), "row_key")
        for name, df in reports.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def current_cells(versions: DataFrame) -> DataFrame:
    """The latest version (by ``written_at``) of every cell of a versioned export."""
    return versions.groupBy(*CELL_KEY).agg(F.max_by("value", "written_at").alias("value")).select(*CELL_COLUMNS)


def upsert_cells(current: DataFrame, new: DataFrame) -> DataFrame:
    """New cells replace cells with the same key; other current cells stay."""
    kept = current.join(new.select(*CELL_KEY).distinct(), on=CELL_KEY, how="left_anti")
    return kept.select(*CELL_COLUMNS).unionByName(new.select(*CELL_COLUMNS))


def replace_tables(current: DataFrame, new: DataFrame) -> DataFrame:
    """Each table with at least one new cell is replaced by its new cells; others stay."""
    touched = new.select("table_name").distinct()
    kept = current.join(touched, on="table_name", how="left_anti")
    return kept.select(*CELL_COLUMNS).unionByName(new.select(*CELL_COLUMNS))


def merge_cells(current: DataFrame, new: DataFrame, replaced: frozenset[str] = frozenset({"top_users"})) -> DataFrame:
    """Replace the tables named in ``replaced`` (when they get new cells); upsert the others."""
    is_replaced = F.col("table_name").isin(list(replaced)) if replaced else F.lit(False)
    new_replaced = new.where(is_replaced)
    new_upserted = new.where(~is_replaced)
    kept = current.join(new_replaced.select("table_name").distinct(), on="table_name", how="left_anti")
    kept = kept.join(new_upserted.select(*CELL_KEY).distinct(), on=CELL_KEY, how="left_anti")
    return kept.select(*CELL_COLUMNS).unionByName(new.select(*CELL_COLUMNS))


def decode_number(value: str | Column) -> Column:
    """Cell text as a double: decimal or scientific notation; None, empty or other text is null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.rlike(NUMBER_TEXT), v.try_cast("double"))


def scan_cells(current: DataFrame) -> DataFrame:
    """Current cells with their values decoded as numbers."""
    return current.select("table_name", "row_key", "qualifier", decode_number("value").alias("value"))


def _integer_text(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("long"))


def scan_top_users(current: DataFrame) -> DataFrame:
    """The published ranked users: one row per current key with rank, user id and count.

    Keys of older rankings are returned as stored; the user id is the integer
    after the last underscore of the key.
    """
    cells = current.where(F.col("table_name") == F.lit("top_users"))
    value = decode_number("value")

    def cell(name: str) -> Column:
        return F.max(F.when(F.col("qualifier") == F.lit(name), value))

    def whole(c: str) -> Column:
        return F.when(F.col(c) == F.floor(F.col(c)), F.col(c))

    rows = cells.groupBy("row_key").agg(cell("rank").alias("_rank"), cell("request_count").alias("_count"))
    return rows.select(
        "row_key",
        whole("_rank").cast("int").alias("rank"),
        _integer_text(F.substring_index("row_key", "_", -1)).alias("user_id"),
        whole("_count").cast("long").alias("request_count"),
    )


def dashboard_overview(current: DataFrame) -> DataFrame:
    """Headline totals from published cells: requests, errors and the overall error rate.

    One row; none at all when region_traffic or service_errors has no current cell.
    """
    t, q = F.col("table_name"), F.col("qualifier")
    value = decode_number("value")
    totals = current.agg(
        F.sum(F.when((t == "region_traffic") & (q == "request_count"), value)).alias("_requests"),
        F.sum(F.when((t == "service_errors") & (q == "error_count"), value)).alias("_errors"),
        F.sum(F.when((t == "service_errors") & (q == "total_requests"), value)).alias("_service_requests"),
        F.count_if(t == "region_traffic").alias("_region_cells"),
        F.count_if(t == "service_errors").alias("_service_cells"),
    )
    return totals.where((F.col("_region_cells") > 0) & (F.col("_service_cells") > 0)).select(
        F.col("_requests").cast("long").alias("total_requests"),
        F.col("_errors").cast("long").alias("total_errors"),
        (F.try_divide(F.col("_errors"), F.col("_service_requests")) * F.lit(100.0)).alias("error_rate"),
    )


# ---------------------------------------------------------------- snapshot store

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class ServingStore:
    """Serving tables kept as Parquet snapshots under one folder.

    Cells live in ``<base>/cells`` partitioned by ``table_name`` and
    ``snapshot``; ``<base>/snapshots`` is an append-only log of committed
    snapshots. A publish writes a new snapshot for each table it changes and
    only then logs it, so readers, who take the latest logged snapshot per
    table, never see a half-written table. A single writer is assumed.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.cells_path = f"{self.base}/cells"
        self.log_path = f"{self.base}/snapshots"
        # Create the snapshot log if the store is new; an existing log is left alone.
        empty_log = self.spark.createDataFrame([], _LOG_SCHEMA)
        empty_log.write.mode("ignore").parquet(self.log_path)
        self._snapshots: dict[str, int] | None = None

    def _log(self) -> list:
        log = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        # One row per committed snapshot: small metadata, not data.
        return log.groupBy("table_name").agg(F.max("snapshot").alias("snapshot")).collect()

    def snapshots(self) -> dict[str, int]:
        """Latest committed snapshot per table; read once, then kept up to date by this writer."""
        if self._snapshots is None:
            self._snapshots = {r["table_name"]: int(r["snapshot"]) for r in self._log()}
        return dict(self._snapshots)

    def _logged(self, tables: list[str], snapshot: int) -> None:
        log = self.spark.createDataFrame([(t, snapshot) for t in tables], "table_name string, snapshot long")
        log = log.withColumn("committed_at", F.current_timestamp()).select(*_LOG_SCHEMA.fieldNames())
        log.coalesce(1).write.mode("append").parquet(self.log_path)
        known = self.snapshots()
        known.update({t: snapshot for t in tables})
        self._snapshots = known

    def _commit(self, cells: DataFrame, tables: list[str], snapshot: int) -> None:
        (
            cells.where(F.col("table_name").isin(tables))
            .withColumn("snapshot", F.lit(snapshot).cast("long"))
            .repartition("table_name", "row_key")
            # Replaces what an unlogged attempt at the same snapshot may have left.
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table_name", "snapshot")
            .parquet(self.cells_path)
        )
        self._logged(tables, snapshot)

    def ensure_tables(self, tables: list[str] | None = None) -> None:
        """Create each serving table (as an empty snapshot) unless it exists already."""
        tables = tables or [t.table_name for t in SERVING_TABLES]
        missing = [t for t in tables if t not in self.snapshots()]
        if missing:
            # An empty snapshot has no cell files; its log entry alone creates the table.
            self._logged(missing, 0)

    def current(self) -> DataFrame:
        """The current cells of every table (latest committed snapshot of each)."""
        snaps = self.snapshots()
        schema = ", ".join(f"{c} string" for c in CELL_COLUMNS)
        wanted = [(t, s) for t, s in snaps.items() if s > 0]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        cells = self.spark.read.schema(f"{schema}, snapshot long").parquet(self.cells_path)
        pick = F.lit(False)
        for t, s in wanted:
            pick = pick | ((F.col("table_name") == t) & (F.col("snapshot") == s))
        return cells.where(pick).select(*CELL_COLUMNS)

    def publish(
        self, new: DataFrame, replaced: frozenset[str] = frozenset({"top_users"}), upsert: bool = True
    ) -> list[str]:
        """Merge ``new`` cells into the store as new snapshots of the tables they touch.

        With ``upsert`` the tables in ``replaced`` are replaced and the others
        upserted; with ``upsert=False`` every touched table is replaced. Tables
        without new cells are left as they are, so an empty report changes
        nothing. The new cells are first written to a staging table in the store,
        so the reports behind them are computed once. Returns the tables that got
        a new snapshot.
        """
        staging = f"{self.base}/staging/{uuid.uuid4().hex}"
        new.select(*CELL_COLUMNS).write.mode("overwrite").parquet(staging)
        staged = self.spark.read.parquet(staging)
        touched = sorted(r["table_name"] for r in staged.select("table_name").distinct().collect())
        if not touched:
            return []
        current = self.current()
        if upsert:
            merged = merge_cells(current, staged, replaced)
        else:
            merged = replace_tables(current, staged)
        snapshot = max(self.snapshots().values(), default=0) + 1
        self._commit(merged, touched, snapshot)
        return touched

    def load_export(self, versions: DataFrame) -> None:
        """Start the store from a versioned cell export: its current cells become the first snapshot."""
        cur = current_cells(versions)
        tables = sorted(r["table_name"] for r in cur.select("table_name").distinct().collect())
        if tables:
            self._commit(cur, tables, max(self.snapshots().values(), default=0) + 1)


# ---------------------------------------------------------------- DuckDB statements

_SQL_CURRENT = """
  SELECT table_name, row_key, family, qualifier, arg_max(value, written_at) AS value
  FROM serving_cells GROUP BY table_name, row_key, family, qualifier"""

_SQL_NUMBER = (
    "CASE WHEN regexp_full_match(value, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(value AS DOUBLE) END"
)

SCAN_CELLS_SQL = f"""
SELECT table_name, row_key, qualifier, {_SQL_NUMBER} AS value FROM ({_SQL_CURRENT}) c
"""

SCAN_TOP_USERS_CELLS_SQL = f"""
WITH cur AS (SELECT row_key, qualifier, {_SQL_NUMBER} AS v FROM ({_SQL_CURRENT}) c WHERE table_name = 'top_users'),
rows AS (SELECT row_key, max(v) FILTER (WHERE qualifier = 'rank') AS r,
                max(v) FILTER (WHERE qualifier = 'request_count') AS n
         FROM cur GROUP BY row_key)
SELECT row_key,
       CAST(CASE WHEN r = floor(r) THEN r END AS INTEGER) AS rank,
       CASE WHEN regexp_full_match(split_part(row_key, '_', -1), '[+-]?[0-9]+')
            THEN TRY_CAST(split_part(row_key, '_', -1) AS BIGINT) END AS user_id,
       CAST(CASE WHEN n = floor(n) THEN n END AS BIGINT) AS request_count
FROM rows
"""

DASHBOARD_OVERVIEW_SQL = f"""
WITH cur AS (SELECT table_name, qualifier, {_SQL_NUMBER} AS v FROM ({_SQL_CURRENT}) c)
SELECT CAST(sum(v) FILTER (WHERE table_name = 'region_traffic' AND qualifier = 'request_count') AS BIGINT) AS total_requests,
       CAST(sum(v) FILTER (WHERE table_name = 'service_errors' AND qualifier = 'error_count') AS BIGINT) AS total_errors,
       sum(v) FILTER (WHERE table_name = 'service_errors' AND qualifier = 'error_count')
         / sum(v) FILTER (WHERE table_name = 'service_errors' AND qualifier = 'total_requests') * 100 AS error_rate
FROM cur
HAVING count(*) FILTER (WHERE table_name = 'region_traffic') > 0
   AND count(*) FILTER (WHERE table_name = 'service_errors') > 0
"""

SERVING_ROW_KEYS_SQL = """
SELECT 'response_metrics' AS table_name, coalesce(endpoint, 'None') AS row_key FROM request_log GROUP BY endpoint
UNION ALL SELECT 'service_errors', coalesce(service, 'None') FROM request_log GROUP BY service
UNION ALL SELECT 'region_traffic', coalesce(region, 'None') FROM request_log GROUP BY region
UNION ALL SELECT 'hourly_traffic', 'hour_' || coalesce(CAST(hour(timezone('UTC', "timestamp")) AS VARCHAR), 'None')
  FROM request_log GROUP BY 2
UNION ALL SELECT 'top_users', 'user_' || CAST(rank AS VARCHAR) || '_' || coalesce(CAST(user_id AS VARCHAR), 'None')
  FROM (SELECT user_id, row_number() OVER (ORDER BY request_count DESC, user_id ASC NULLS FIRST) AS rank
        FROM (SELECT user_id, count(*) AS request_count FROM request_log GROUP BY user_id
              ORDER BY request_count DESC, user_id ASC NULLS FIRST LIMIT 100) t) r
"""
