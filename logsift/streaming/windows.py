"""Live windowed reports over the ingested fact stream.

Each report is a summary (``logsift.streaming.sinks``): every micro-batch adds its own
counts, sums and maxima per window, and reading adds them up. Lines count however late
they land and whatever times other lines carry, and after all lines have arrived the
result is the final one, whatever the batch boundaries or restarts were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import count_errors, count_rows, percent
from logsift.streaming.sinks import Summary


def timed(events: DataFrame) -> DataFrame:
    """Events with a timestamp."""
    return events.where(F.col("timestamp").isNotNull())


def service_error_windows(events: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Requests and errors per service in tumbling windows of request time."""
    return (
        timed(events)
        .groupBy(F.window("timestamp", width).alias("w"), "service")
        .agg(count_rows().alias("request_count"), count_errors().alias("error_count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "service",
            "request_count",
            "error_count",
        )
    )


SERVICE_WINDOWS = Summary(
    service_error_windows, ["window_start", "window_end", "service"], {"request_count": F.sum, "error_count": F.sum}
)


def error_spike_alerts(windows: DataFrame, min_requests: int = 10, min_error_rate: float = 25.0) -> DataFrame:
    """Windows in which a service has at least ``min_requests`` and an error rate of ``min_error_rate``%."""
    rated = windows.withColumn("error_rate", percent("error_count", "request_count"))
    return rated.where((F.col("request_count") >= min_requests) & (F.col("error_rate") >= min_error_rate)).select(
        "window_start", "service", "request_count", "error_count", "error_rate"
    )


def endpoint_latency_windows(events: DataFrame, width: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Count, sum and maximum of latency per endpoint over sliding windows."""
    latency = F.col("response_time")
    return (
        timed(events)
        .groupBy(F.window("timestamp", width, slide).alias("w"), "endpoint")
        .agg(
            count_rows().alias("request_count"),
            F.count(latency).alias("latency_count"),
            F.sum(latency.cast("long")).alias("latency_sum"),
            F.max(latency).alias("max_response_time"),
        )
        .select(F.col("w.start").alias("window_start"), "endpoint", "request_count", "latency_count", "latency_sum", "max_response_time")
    )


ENDPOINT_WINDOWS = Summary(
    endpoint_latency_windows,
    ["window_start", "endpoint"],
    {"request_count": F.sum, "latency_count": F.sum, "latency_sum": F.sum, "max_response_time": F.max},
)


def with_mean_latency(windows: DataFrame) -> DataFrame:
    """Endpoint windows with their mean latency, null if no request has one."""
    mean = F.try_divide(F.col("latency_sum").cast("double"), F.col("latency_count"))
    return windows.select("window_start", "endpoint", "request_count", mean.alias("avg_response_time"), "max_response_time")


def user_hour_counts(events: DataFrame) -> DataFrame:
    """Requests per user and UTC clock hour (null users left out)."""
    return (
        timed(events)
        .where(F.col("user_id").isNotNull())
        .groupBy(F.window("timestamp", "1 hour").alias("w"), "user_id")
        .agg(count_rows().alias("request_count"))
        .select(F.col("w.start").alias("window_start"), "user_id", "request_count")
    )


USER_HOURS = Summary(user_hour_counts, ["window_start", "user_id"], {"request_count": F.sum})


def top_users_per_hour(counts: DataFrame, n: int = 10) -> DataFrame:
    """Rank users within each hour by requests, then user id; keep ranks 1..n.

    The window is partitioned by hour, so each hour's users are ranked in
    their own task.
    """
    order = Window.partitionBy("window_start").orderBy(F.col("request_count").desc(), F.col("user_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("window_start", "rank", "user_id", "request_count")


def late_lines_per_file(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per landed file: lines, timed lines, lines more than an hour older than the landing, max delay."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (
        events.groupBy("file_name", "landed_at")
        .agg(
            count_rows().alias("lines"),
            F.count("timestamp").alias("timed_lines"),
            F.count_if(delay > late_after_seconds).alias("late_lines"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


LATE_LINES = Summary(
    late_lines_per_file,
    ["file_name", "landed_at"],
    {"lines": F.sum, "timed_lines": F.sum, "late_lines": F.sum, "max_delay_seconds": F.max},
)
