"""Serving cells: keys, cell round trips, current versions, merges and the snapshot store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsift.operators import serving as sv
from logsift.operators.reports import region_traffic, service_errors
from logsift.plans import serving as jobs
from logsift.session import work_dir
from tests.conftest import assert_matches_sql, duck, scale_dir

CASES = [
    (jobs.serving_row_keys, sv.SERVING_ROW_KEYS_SQL),
    (jobs.scan_cells, sv.SCAN_CELLS_SQL),
    (jobs.scan_top_users_cells, sv.SCAN_TOP_USERS_CELLS_SQL),
    (jobs.dashboard_overview, sv.DASHBOARD_OVERVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_serving_jobs_match_sql(spark, scale, job, sql):
    base = scale_dir(scale)
    assert_matches_sql(job(spark, base), duck(base), sql)


def test_cells_decode_back_to_reports(spark, odd):
    logs = spark.read.parquet(f"{odd}/request_log.parquet")
    reports = {"service_errors": service_errors(logs), "region_traffic": region_traffic(logs)}
    cells = sv.scan_cells(sv.report_cells(reports))
    got = {(r.table_name, r.row_key, r.qualifier): r.value for r in cells.collect()}
    for r in reports["service_errors"].collect():
        key = r.service if r.service is not None else "None"
        assert got[("service_errors", key, "total_requests")] == r.total_requests
        assert got[("service_errors", key, "error_rate")] == r.error_rate
    for r in reports["region_traffic"].collect():
        key = r.region if r.region is not None else "None"
        assert got[("region_traffic", key, "avg_response_time")] == r.avg_response_time


def test_row_keys_unique_and_unpadded(spark, odd):
    keys = jobs.serving_row_keys(spark, odd)
    assert keys.count() == keys.distinct().count()
    hours = {r.row_key for r in keys.where("table_name = 'hourly_traffic'").collect()}
    assert "hour_2" in hours and "hour_02" not in hours


def _cells(spark, rows):
    # Cells passed in by the tests below are made up for the test.
    return spark.createDataFrame(rows, "table_name string, row_key string, family string, qualifier string, value string")


def test_upsert_keeps_old_keys_and_replace_drops_them(spark):
    old = _cells(spark, [("top_users", "user_1_7", "user", "rank", "1"), ("region_traffic", "eu", "traffic", "request_count", "5")])
    new = _cells(spark, [("top_users", "user_2_7", "user", "rank", "2")])
    up = {(r.table_name, r.row_key) for r in sv.upsert_cells(old, new).collect()}
    assert up == {("top_users", "user_1_7"), ("top_users", "user_2_7"), ("region_traffic", "eu")}
    rep = {(r.table_name, r.row_key) for r in sv.replace_tables(old, new).collect()}
    assert rep == {("top_users", "user_2_7"), ("region_traffic", "eu")}
    empty = _cells(spark, [])
    assert sorted(sv.merge_cells(old, empty).collect()) == sorted(old.collect())


def test_current_version_wins(spark):
    # Two made-up versions of one cell.
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    versions = spark.createDataFrame(
        [("service_errors", "a", "stats", "error_count", "1", t0), ("service_errors", "a", "stats", "error_count", "2", t1)],
        "table_name string, row_key string, family string, qualifier string, value string, written_at timestamp",
    )
    assert [r.value for r in sv.current_cells(versions).collect()] == ["2"]


def test_store_publish_is_idempotent_and_replaces_top_users(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/request_log.parquet")
    versions = spark.read.parquet(f"{sf001}/serving_cells.parquet")
    store = sv.ServingStore(spark, work_dir(spark, "test_store"))
    store.ensure_tables()
    store.ensure_tables()
    assert set(store.snapshots()) == {t.table_name for t in sv.SERVING_TABLES}
    store.load_export(versions)
    new = sv.report_cells(sv.standard_reports(logs))
    store.publish(new)
    first = sorted(store.current().collect())
    store.publish(new)
    assert sorted(store.current().collect()) == first
    current = store.current()
    top_keys = {r.row_key for r in current.where("table_name = 'top_users'").collect()}
    assert top_keys == {r.row_key for r in new.where("table_name = 'top_users'").collect()}
    old_regions = sv.current_cells(versions).where("table_name = 'region_traffic'").select("row_key", "qualifier")
    kept = current.where("table_name = 'region_traffic'").select("row_key", "qualifier")
    assert old_regions.subtract(kept).count() == 0
    # An empty publish changes nothing.
    assert store.publish(new.where(F.lit(False))) == []
    assert sorted(store.current().collect()) == first


def test_write_analysis_reports_folders(spark, sf0001):
    out = jobs.write_analysis_reports(spark, sf0001)
    counts = {r.report: r.n for r in out.groupBy("report").agg(F.count("*").alias("n")).collect()}
    logs = spark.read.parquet(f"{sf0001}/request_log.parquet")
    assert counts["top_users"] == min(100, logs.select("user_id").distinct().count())
    total = out.where("report = 'region_traffic'").agg(F.sum("request_count")).first()[0]
    assert total == logs.count()
    se = out.where("report = 'service_errors'")
    assert se.where("error_rate IS NULL OR avg_response_time IS NOT NULL").count() == 0


def test_reopened_store_keeps_its_tables(spark, sf0001):
    versions = spark.read.parquet(f"{sf0001}/serving_cells.parquet")
    base = work_dir(spark, "test_reopen")
    first = sv.ServingStore(spark, base)
    first.ensure_tables()
    first.load_export(versions)
    before = sorted(first.current().collect(), key=repr)
    again = sv.ServingStore(spark, base)
    again.ensure_tables()
    assert again.snapshots() == first.snapshots()
    assert sorted(again.current().collect(), key=repr) == before
