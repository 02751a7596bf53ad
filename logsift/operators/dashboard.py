"""Views the operations dashboard draws: headline totals, shares, ordered series
and short leaderboards. Each takes a report (a small aggregate) and reshapes it,
so none of them touches the log table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import percent
from logsift.operators.reports import SQL_UTC_HOUR, rank_users, top_users


def overview_kpis(region_report: DataFrame, service_report: DataFrame) -> DataFrame:
    """One row: total requests (region report), total errors and the overall error rate.

    The rate is a ratio of sums (all errors over all service requests), not a mean
    of per-service rates. The two reports are stacked and summed in one
    aggregation; no row is returned when either report is empty.
    """
    stacked = region_report.select(
        F.col("request_count").alias("_region_requests"),
        F.lit(None).cast("long").alias("_service_requests"),
        F.lit(None).cast("long").alias("_errors"),
        F.lit(1).alias("_from_region"),
    ).unionByName(
        service_report.select(
            F.lit(None).cast("long").alias("_region_requests"),
            F.col("total_requests").alias("_service_requests"),
            F.col("error_count").alias("_errors"),
            F.lit(0).alias("_from_region"),
        )
    )
    totals = stacked.agg(
        F.sum("_region_requests").cast("long").alias("total_requests"),
        F.sum("_errors").cast("long").alias("total_errors"),
        F.sum("_service_requests").alias("_service_requests"),
        F.count_if(F.col("_from_region") == 1).alias("_region_rows"),
        F.count_if(F.col("_from_region") == 0).alias("_service_rows"),
    )
    return totals.where((F.col("_region_rows") > 0) & (F.col("_service_rows") > 0)).select(
        "total_requests", "total_errors", percent("total_errors", "_service_requests").alias("error_rate")
    )


OVERVIEW_KPIS_SQL = """
SELECT count(*) AS total_requests, count(*) FILTER (WHERE level = 'ERROR') AS total_errors,
       (count(*) FILTER (WHERE level = 'ERROR'))::DOUBLE / count(*) * 100 AS error_rate
FROM request_log HAVING count(*) > 0
"""


def region_share(region_report: DataFrame) -> DataFrame:
    """Each region's share of all requests in percent, for the pie chart."""
    total = region_report.select(F.sum("request_count")).scalar()
    return region_report.select("region", "request_count", percent("request_count", total).alias("share_pct"))


REGION_SHARE_SQL = """
SELECT region, count(*) AS request_count,
       count(*)::DOUBLE / (SELECT count(*) FROM request_log) * 100 AS share_pct
FROM request_log GROUP BY region
"""


def service_error_rates(service_report: DataFrame) -> DataFrame:
    """The bar-chart series: service and error rate, in service order, null first."""
    return service_report.select("service", "error_rate").orderBy(F.col("service").asc_nulls_first())


SERVICE_ERROR_RATES_SQL = """
SELECT service, (count(*) FILTER (WHERE level = 'ERROR'))::DOUBLE / count(*) * 100 AS error_rate
FROM request_log GROUP BY service ORDER BY service NULLS FIRST
"""


def slowest_endpoints(metrics: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` endpoints with the highest mean latency, null means last, ties by endpoint."""
    return metrics.orderBy(
        F.col("avg_response_time").desc_nulls_last(), F.col("endpoint").asc_nulls_first()
    ).limit(n)


def user_leaderboard(logs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest users with their 1-based rank."""
    return rank_users(top_users(logs, n))


USER_LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY request_count DESC, user_id ASC NULLS FIRST) AS INTEGER) AS rank,
       user_id, request_count
FROM (SELECT user_id, count(*) AS request_count FROM request_log GROUP BY user_id
      ORDER BY request_count DESC, user_id ASC NULLS FIRST LIMIT 20) t
"""


def hourly_trend(hourly_report: DataFrame) -> DataFrame:
    """Request counts per hour of day in numeric order (2 before 10), null hour last."""
    return hourly_report.select("hour", "request_count").orderBy(F.col("hour").asc_nulls_last())


HOURLY_TREND_SQL = f"""
SELECT {SQL_UTC_HOUR} AS hour, count(*) AS request_count FROM request_log GROUP BY 1 ORDER BY 1 NULLS LAST
"""
