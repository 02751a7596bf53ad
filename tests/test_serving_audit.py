"""The audit of published cells: fresh cells all match, and each change shows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from logsift.operators.serving_audit import accepted_percentiles, audit_cells
from logsift.plans import serving as jobs
from logsift.schema import CELL_COLUMNS
from logsift.sources.tables import read_request_log


def test_fresh_cells_match_and_changes_show(spark, sf0001):
    fresh = jobs.publish_cells_replace(spark, sf0001)
    logs = read_request_log(spark, sf0001)
    total = fresh.count()
    assert {r.status for r in audit_cells(fresh, logs).select("status").distinct().collect()} == {"match"}

    errors = (F.col("table_name") == "service_errors") & (F.col("qualifier") == "error_count")
    changed = fresh.where(F.col("table_name") != "region_traffic").withColumn("value", F.when(errors, "None").otherwise(F.col("value")))
    extra = spark.createDataFrame([("top_users", "user_101_5", "user", "rank", "1.01E+02")], CELL_COLUMNS)
    audit = audit_cells(changed.unionByName(extra), logs).collect()
    statuses = Counter((r.table_name, r.status) for r in audit)
    regions, services = fresh.where("table_name = 'region_traffic'").count(), fresh.where(errors).count()
    assert statuses["region_traffic", "missing"] == regions and statuses["service_errors", "differs"] == services
    assert statuses["top_users", "stale"] == 1 and len(audit) == total + 1
    assert [r.published_value for r in audit if r.status == "stale"] == [101.0]
    assert all(r.published_value is None and r.due_value is not None for r in audit if r.status in ("missing", "differs"))


def test_accepted_percentiles_hold_a_near_rank(spark):
    logs = spark.createDataFrame([("/a", i // 2) for i in range(1, 1001)] + [(None, None), (None, 5)], "endpoint string, response_time int")
    found: dict[tuple[str, str], set[float]] = {}
    for r in accepted_percentiles(logs).collect():
        found.setdefault((r.row_key, r.qualifier), set()).add(r.value)
    # Latency v holds ranks 2v and 2v + 1; ranks 940 to 960 and 980 to 1000 are near enough.
    assert found == {
        ("/a", "p95_response_time"): {float(v) for v in range(470, 481)},
        ("/a", "p99_response_time"): {float(v) for v in range(490, 501)},
        ("None", "p95_response_time"): {5.0},
        ("None", "p99_response_time"): {5.0},
    }
