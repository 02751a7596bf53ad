"""Jobs that keep small summaries of the logs and answer from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import change_points, rollups
from logsift.session import use_utc, work_dir
from logsift.sources.tables import read_named, read_request_log
from logsift.sources.warehouse import Warehouse


def _utc(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


#: A week, and a night with the day after it.
SPANS = ((_utc(2), _utc(9)), (_utc(9, 18), _utc(11, 6)))


def latency_rollup(spark: SparkSession, base: str, spans: Sequence[tuple[dt.datetime, dt.datetime]] = SPANS) -> DataFrame:
    """Latency per endpoint over spans of hours, answered from stored hourly summaries."""
    use_utc(spark)
    warehouse = Warehouse(spark, work_dir(spark, "rollups"))
    rollups.add_latencies(warehouse, read_request_log(spark, base), "first")
    return rollups.latency_of_spans(warehouse, spans)


def returning_users(spark: SparkSession, base: str) -> DataFrame:
    """How many visitors of each day came back on each later day, estimated from stored daily summaries."""
    use_utc(spark)
    warehouse = Warehouse(spark, work_dir(spark, "rollups"))
    rollups.add_visitors(warehouse, read_named(spark, base, "edge_requests"), "first")
    return rollups.returning_visitors(warehouse)


def latency_change_points(spark: SparkSession, base: str) -> DataFrame:
    """When each endpoint's usual latency at the edge shifted, and by how much."""
    use_utc(spark)
    return change_points.latency_change_points(read_named(spark, base, "edge_requests"))
