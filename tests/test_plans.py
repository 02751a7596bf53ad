"""Physical plans: pushed filters, pruned columns, partial aggregation, top-k, no Python on batch paths."""

from __future__ import annotations

import pytest

from logsift.plans import ingest, membership, reports
from tests.conftest import scale_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_filters_reach_the_scan(spark):
    base = scale_dir("sf0.01")
    user_plan = plan_of(reports.user_exists(spark, base))
    assert "EqualTo(user_id,42)" in user_plan
    ip_plan = plan_of(reports.ip_suffix_count(spark, base))
    assert "StringEndsWith(ip,.100)" in ip_plan


def test_reports_read_only_their_columns(spark):
    plan = plan_of(reports.service_errors(spark, scale_dir("sf0.01")))
    assert "ReadSchema: struct<service:string,level:string>" in plan


def test_grouping_aggregates_before_the_shuffle(spark):
    plan = plan_of(reports.region_traffic(spark, scale_dir("sf0.01")))
    assert "partial_count" in plan and "partial_avg" in plan


def test_top_k_avoids_a_full_sort(spark):
    plan = plan_of(reports.top_users(spark, scale_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [
    reports.endpoint_report, reports.slow_request_outliers, reports.enrich_logs_with_accounts,
    ingest.parse_log_lines, membership.bloom_probe, membership.compare_ip_lookups,
])
def test_batch_jobs_use_no_python_functions(spark, job):
    plan = plan_of(job(spark, scale_dir("sf0.01")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_account_join_is_broadcast_after_its_size_check(spark):
    plan = plan_of(reports.enrich_logs_with_accounts(spark, scale_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan


def test_cluster_settings_scale_with_input():
    from logsift.session import cluster_settings

    small = cluster_settings(10 * 1024**3)
    large = cluster_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_exact_percentiles_shuffle_a_histogram_not_raw_groups(spark):
    plan = plan_of(reports.response_time_metrics_exact(spark, scale_dir("sf0.01")))
    # One exchange for the (endpoint, latency) histogram, one for the per-endpoint running sum;
    # the final aggregate reuses the second partitioning.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "percentile" not in plan.lower()
    assert "partial_count" in plan


def test_streams_drop_nothing_as_late(spark, tmp_path):
    from logsift.streaming import ingest, jobs
    from logsift.streaming.sources import ingested_events, landed_lines

    events = ingested_events(spark, str(tmp_path))
    parsed = ingest.parse_landed(landed_lines(spark, str(tmp_path)))
    for df in (parsed, events, *(summary.of(events) for summary in jobs.LIVE_SUMMARIES.values())):
        assert "EventTimeWatermark" not in df._jdf.queryExecution().analyzed().toString()


def test_slow_requests_are_found_without_shuffling_the_log(spark, sf0001):
    from logsift.operators.breakdowns import slow_request_outliers

    logs = spark.read.parquet(f"{sf0001}/request_log.parquet")
    plan = slow_request_outliers(logs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
