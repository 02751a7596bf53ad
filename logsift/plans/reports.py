"""Report jobs: read the tables under a base folder and run one report.

Each function takes the session and the folder holding the tables
(``request_log.parquet``, ``accounts.parquet``, ...) and returns a lazy
DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import (
    breakdowns,
    concurrency,
    dashboard,
    enrich,
    error_changes,
    forecast,
    journeys,
    paths,
    reports,
    sketches,
    templates,
)
from logsift.session import use_utc
from logsift.sources.tables import read_named, read_request_log


def _logs(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_request_log(spark, base)


def record_count(spark: SparkSession, base: str) -> DataFrame:
    return reports.record_count(_logs(spark, base))


def response_time_metrics(spark: SparkSession, base: str) -> DataFrame:
    return reports.response_time_metrics(_logs(spark, base))


def response_time_metrics_exact(spark: SparkSession, base: str) -> DataFrame:
    return reports.response_time_metrics(_logs(spark, base), exact=True)


def service_errors(spark: SparkSession, base: str) -> DataFrame:
    return reports.service_errors(_logs(spark, base))


def region_traffic(spark: SparkSession, base: str) -> DataFrame:
    return reports.region_traffic(_logs(spark, base))


def hourly_traffic(spark: SparkSession, base: str) -> DataFrame:
    return reports.hourly_traffic(_logs(spark, base))


def top_users(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_users(_logs(spark, base))


def rank_users(spark: SparkSession, base: str) -> DataFrame:
    return reports.rank_users(reports.top_users(_logs(spark, base)))


def top_ips(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_ips(_logs(spark, base))


def endpoint_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.endpoint_report(_logs(spark, base))


def summary_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.summary_report(_logs(spark, base))


def logs_with_hour(spark: SparkSession, base: str) -> DataFrame:
    return reports.with_hour(_logs(spark, base))


def distinct_users(spark: SparkSession, base: str) -> DataFrame:
    return reports.distinct_users(_logs(spark, base))


def distinct_ips(spark: SparkSession, base: str) -> DataFrame:
    return reports.distinct_ips(_logs(spark, base))


def user_exists(spark: SparkSession, base: str) -> DataFrame:
    return reports.user_exists(_logs(spark, base))


def ip_suffix_count(spark: SparkSession, base: str) -> DataFrame:
    return reports.ip_suffix_count(_logs(spark, base))


def daily_service_health(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.daily_service_health(_logs(spark, base))


def endpoint_service_matrix(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.endpoint_service_matrix(_logs(spark, base))


def status_code_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.status_code_breakdown(_logs(spark, base))


def error_code_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.error_code_breakdown(_logs(spark, base))


def warn_phrase_counts(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.warn_phrase_counts(_logs(spark, base))


def hourly_buckets(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.hourly_buckets(_logs(spark, base))


def region_hour_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.region_hour_heatmap(_logs(spark, base))


def latency_histogram(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.latency_histogram(_logs(spark, base))


def ip_last_octets(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.ip_last_octets(_logs(spark, base))


def ip_octet_traffic(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.ip_octet_traffic(_logs(spark, base))


def distinct_users_per_endpoint(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.distinct_users_per_endpoint(_logs(spark, base))


def user_activity_profile(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.user_activity_profile(_logs(spark, base))


def ip_user_fanout(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.ip_user_fanout(_logs(spark, base))


def slow_request_outliers(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.slow_request_outliers(_logs(spark, base))


def ip_subnet_traffic(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.ip_subnet_traffic(_logs(spark, base))


def status_class_trend(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.status_class_trend(_logs(spark, base))


def endpoint_p95_day_over_day(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.endpoint_p95_day_over_day(_logs(spark, base))


def error_budget_burn(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.error_budget_burn(_logs(spark, base))


def enrich_logs_with_accounts(spark: SparkSession, base: str) -> DataFrame:
    return enrich.enrich_logs_with_accounts(_logs(spark, base), read_named(spark, base, "accounts"))


def account_tier_traffic(spark: SparkSession, base: str) -> DataFrame:
    return enrich.account_tier_traffic(_logs(spark, base), read_named(spark, base, "accounts"))


def orphan_user_requests(spark: SparkSession, base: str) -> DataFrame:
    return enrich.orphan_user_requests(_logs(spark, base), read_named(spark, base, "accounts"))


def account_first_day_activity(spark: SparkSession, base: str) -> DataFrame:
    return enrich.account_first_day_activity(_logs(spark, base), read_named(spark, base, "accounts"))


def overview_kpis(spark: SparkSession, base: str) -> DataFrame:
    logs = _logs(spark, base)
    return dashboard.overview_kpis(reports.region_traffic(logs), reports.service_errors(logs))


def region_share(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.region_share(reports.region_traffic(_logs(spark, base)))


def service_error_rates(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.service_error_rates(reports.service_errors(_logs(spark, base)))


def slowest_endpoints(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.slowest_endpoints(reports.response_time_metrics(_logs(spark, base)))


def user_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.user_leaderboard(_logs(spark, base))


def hourly_trend(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.hourly_trend(reports.hourly_traffic(_logs(spark, base)))


def approx_distinct_users_per_service(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_distinct_users_per_service(_logs(spark, base))


def approx_heavy_hitter_ips(spark: SparkSession, base: str) -> DataFrame:
    return sketches.heavy_hitter_ips(_logs(spark, base))


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_latency_quantiles(_logs(spark, base))


def checkout_funnel(spark: SparkSession, base: str) -> DataFrame:
    return journeys.checkout_funnel(_logs(spark, base))


def error_cascades(spark: SparkSession, base: str) -> DataFrame:
    return journeys.error_cascades(_logs(spark, base))


def request_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecast.request_forecast(_logs(spark, base))


def last_success_before_error(spark: SparkSession, base: str) -> DataFrame:
    """For every failed request, what last worked for the same user and how long before."""
    return journeys.last_success_before_error(_logs(spark, base))


def message_templates(spark: SparkSession, base: str) -> DataFrame:
    """The kinds of message in the log, with the parts that vary left open."""
    return templates.message_templates(_logs(spark, base))


def peak_concurrency(spark: SparkSession, base: str) -> DataFrame:
    """How many requests each service handles at once, per hour."""
    return concurrency.peak_concurrency(_logs(spark, base))


def explain_error_change(spark: SparkSession, base: str) -> DataFrame:
    """Where the change in errors from 12 to 13 March comes from."""
    return error_changes.explain_error_change(_logs(spark, base))


def frequent_paths(spark: SparkSession, base: str) -> DataFrame:
    """The sequences of endpoints that at least 1% of visits follow."""
    use_utc(spark)
    return paths.frequent_paths(read_named(spark, base, "edge_requests"))
