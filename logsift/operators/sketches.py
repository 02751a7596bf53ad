"""Bounded-error summaries: distinct counts, quantiles and heavy hitters.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles). Each task builds a sketch of its
rows and only sketches are shuffled, so the cost per group is fixed however
many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import count_rows

# Relative standard deviation of the distinct-count estimate; the typical error
# is well inside 5% at this setting.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_per_service(logs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per service: exact row count and the estimated number of distinct users."""
    return logs.groupBy("service").agg(
        count_rows().alias("request_count"),
        F.approx_count_distinct("user_id", rsd).alias("approx_distinct_users"),
    )


def approx_latency_quantiles(logs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per service: exact row count and approximate p50, p90 and p99 latency.

    The rank error of each quantile is at most n / ``accuracy``.
    """
    q = F.percentile_approx("response_time", [0.5, 0.9, 0.99], accuracy)
    return (
        logs.groupBy("service")
        .agg(count_rows().alias("request_count"), q.alias("_q"))
        .select(
            "service",
            "request_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_hitter_ips(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Client addresses carrying at least ``min_share`` of all rows, with their counts.

    The per-address counts are exact: a grouped count with partial aggregation
    is as cheap as a sketch here, because the shuffle carries one row per
    address per task. The total is a scalar subquery over the same scan plan.
    """
    per_ip = logs.where(F.col("ip").isNotNull()).groupBy("ip").agg(count_rows().alias("estimated_count"))
    total = logs.select(count_rows()).scalar()
    return per_ip.where(F.col("estimated_count") >= total * F.lit(min_share))
