"""Report jobs compared with their DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from logsift.operators import breakdowns, dashboard, enrich, journeys, reports
from logsift.plans import reports as jobs
from tests.conftest import assert_matches_sql, duck

CASES = [
    (jobs.record_count, reports.RECORD_COUNT_SQL, False),
    (jobs.service_errors, reports.SERVICE_ERRORS_SQL, False),
    (jobs.region_traffic, reports.REGION_TRAFFIC_SQL, False),
    (jobs.hourly_traffic, reports.HOURLY_TRAFFIC_SQL, True),
    (jobs.top_users, reports.TOP_USERS_SQL, True),
    (jobs.top_ips, reports.TOP_IPS_SQL, True),
    (jobs.rank_users, reports.RANK_USERS_SQL, True),
    (jobs.response_time_metrics_exact, reports.RESPONSE_TIME_METRICS_EXACT_SQL, False),
    (jobs.endpoint_report, reports.ENDPOINT_REPORT_SQL, False),
    (jobs.summary_report, reports.SUMMARY_REPORT_SQL, False),
    (jobs.distinct_users, reports.DISTINCT_USERS_SQL, False),
    (jobs.distinct_ips, reports.DISTINCT_IPS_SQL, False),
    (jobs.user_exists, reports.USER_EXISTS_SQL, False),
    (jobs.ip_suffix_count, reports.IP_SUFFIX_COUNT_SQL, False),
    (jobs.daily_service_health, breakdowns.DAILY_SERVICE_HEALTH_SQL, False),
    (jobs.endpoint_service_matrix, breakdowns.ENDPOINT_SERVICE_MATRIX_SQL, False),
    (jobs.hourly_buckets, breakdowns.HOURLY_BUCKETS_SQL, False),
    (jobs.region_hour_heatmap, breakdowns.REGION_HOUR_HEATMAP_SQL, False),
    (jobs.status_code_breakdown, breakdowns.STATUS_CODE_BREAKDOWN_SQL, False),
    (jobs.error_code_breakdown, breakdowns.ERROR_CODE_BREAKDOWN_SQL, False),
    (jobs.latency_histogram, breakdowns.LATENCY_HISTOGRAM_SQL, False),
    (jobs.ip_last_octets, breakdowns.IP_LAST_OCTETS_SQL, False),
    (jobs.ip_octet_traffic, breakdowns.IP_OCTET_TRAFFIC_SQL, False),
    (jobs.distinct_users_per_endpoint, breakdowns.DISTINCT_USERS_PER_ENDPOINT_SQL, False),
    (jobs.user_activity_profile, breakdowns.USER_ACTIVITY_PROFILE_SQL, False),
    (jobs.ip_user_fanout, breakdowns.IP_USER_FANOUT_SQL, False),
    (jobs.slow_request_outliers, breakdowns.SLOW_REQUEST_OUTLIERS_SQL, False),
    (jobs.ip_subnet_traffic, breakdowns.IP_SUBNET_TRAFFIC_SQL, False),
    (jobs.status_class_trend, breakdowns.STATUS_CLASS_TREND_SQL, False),
    (jobs.endpoint_p95_day_over_day, breakdowns.ENDPOINT_P95_DAY_OVER_DAY_SQL, False),
    (jobs.error_budget_burn, breakdowns.ERROR_BUDGET_BURN_SQL, False),
    (jobs.enrich_logs_with_accounts, enrich.ENRICH_LOGS_WITH_ACCOUNTS_SQL, False),
    (jobs.account_tier_traffic, enrich.ACCOUNT_TIER_TRAFFIC_SQL, False),
    (jobs.orphan_user_requests, enrich.ORPHAN_USER_REQUESTS_SQL, False),
    (jobs.account_first_day_activity, enrich.ACCOUNT_FIRST_DAY_ACTIVITY_SQL, False),
    (jobs.overview_kpis, dashboard.OVERVIEW_KPIS_SQL, False),
    (jobs.region_share, dashboard.REGION_SHARE_SQL, False),
    (jobs.service_error_rates, dashboard.SERVICE_ERROR_RATES_SQL, True),
    (jobs.user_leaderboard, dashboard.USER_LEADERBOARD_SQL, True),
    (jobs.hourly_trend, dashboard.HOURLY_TREND_SQL, True),
    (jobs.checkout_funnel, journeys.CHECKOUT_FUNNEL_SQL, False),
    (jobs.error_cascades, journeys.ERROR_CASCADES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, scale, job, sql, ordered):
    from tests.conftest import scale_dir

    base = scale_dir(scale)
    assert_matches_sql(job(spark, base), duck(base), sql, ordered)


def test_p95_change_skips_days_without_latencies(spark):
    # Made-up requests for the test: the second day has no latencies.
    from logsift.operators.breakdowns import endpoint_p95_day_over_day

    rows = [(dt.datetime(2026, 3, d, 12), "/a", ms) for d, ms in ((1, 100), (2, None), (3, 130))]
    logs = spark.createDataFrame(rows, "timestamp timestamp, endpoint string, response_time int")
    got = {r.day.day: (r.previous_p95, r.p95_change) for r in endpoint_p95_day_over_day(logs).collect()}
    assert got == {1: (None, None), 2: (100, None), 3: (100, 30)}


def test_errors_across_slots_and_at_the_same_moment(spark):
    # Made-up errors for the test: seconds after noon, in slots of 60 seconds.
    noon = dt.datetime(2026, 3, 1, 12)
    errors = [("a", 1, 50), ("b", 1, 110), ("c", 1, 171), ("a", 2, 5), ("b", 2, 5), ("a", 3, 30), ("b", 3, 59), ("b", 3, 61)]
    rows = [("ERROR", service, user, noon + dt.timedelta(seconds=s)) for service, user, s in errors]
    logs = spark.createDataFrame(rows, "level string, service string, user_id long, timestamp timestamp")
    got = {(r.service, r.next_service): (r.errors, r.followed_errors, r.preceded_errors) for r in journeys.error_cascades(logs).collect()}
    assert got == {("a", "b"): (3, 2, 0), ("b", "a"): (4, 0, 3)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_the_last_weeks_mean(spark, scale):
    from tests.conftest import scale_dir

    base = scale_dir(scale)
    rows = jobs.request_forecast(spark, base).collect()
    plain = {}
    for service, hour, mean, actual in duck(base).execute("""
        SELECT service, hour(timezone('UTC', "timestamp")), count(*) FILTER ("timestamp" < '2026-03-14 00:00:00+00') / 7.0,
               count(*) FILTER ("timestamp" >= '2026-03-14 00:00:00+00')
        FROM request_log WHERE "timestamp" >= '2026-03-07 00:00:00+00' AND "timestamp" < '2026-03-15 00:00:00+00' GROUP BY 1, 2""").fetchall():
        plain[service, hour] = float(mean), actual
    assert len({(r.service, r.hour_start) for r in rows}) == len(rows) == 24 * len({r.service for r in rows})
    seen = [(r, *plain.get((r.service, r.hour_start.hour), (0.0, 0))) for r in rows]
    assert all(r.actual_requests == actual and r.predicted_requests >= 0 for r, _, actual in seen)
    assert sum(abs(r.predicted_requests - actual) for r, _, actual in seen) <= 1.1 * sum(abs(mean - actual) for _, mean, actual in seen)


def test_forecast_ignores_later_requests(spark, sf0001):
    from logsift.operators.forecast import request_forecast

    logs = spark.read.parquet(f"{sf0001}/request_log.parquet")
    day = dt.date(2026, 3, 12)
    forecast = lambda rows: sorted((str(r.service), r.hour_start, r.predicted_requests) for r in request_forecast(rows, day).collect())
    assert forecast(logs) == forecast(logs.where("timestamp < '2026-03-12'"))
