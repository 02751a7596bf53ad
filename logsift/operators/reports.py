"""The standard traffic reports over the log fact table.

Every report is one grouped aggregation with map-side partial aggregation, so
a group holding a large share of the rows (one busy account, one region) is
combined inside each task before anything is shuffled. Group values are used
exactly as stored: case and surrounding spaces matter and null is a group of
its own. ``count`` counts rows, including rows with a null latency; means and
percentiles skip null latencies.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import count_errors, count_rows, percent, utc_hour
from logsift.operators.latency import latency_profile

# Approximate percentiles keep their rank error below n / accuracy.
DEFAULT_ACCURACY = 10_000

# Hour of day in UTC, in DuckDB SQL, independent of the DuckDB time zone.
SQL_UTC_HOUR = 'CAST(hour(timezone(\'UTC\', "timestamp")) AS INTEGER)'


def with_hour(logs: DataFrame) -> DataFrame:
    """Add ``hour``, the UTC hour of day of ``timestamp``, unless the column exists."""
    if "hour" in logs.columns:
        return logs
    return logs.withColumn("hour", utc_hour("timestamp"))


LOGS_WITH_HOUR_SQL = f"SELECT *, {SQL_UTC_HOUR} AS hour FROM request_log"


def record_count(logs: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats and all-null rows included."""
    return logs.agg(count_rows().alias("record_count"))


RECORD_COUNT_SQL = "SELECT count(*) AS record_count FROM request_log"


def traffic_by(logs: DataFrame, key: str) -> DataFrame:
    """Request count and mean latency per value of ``key``."""
    return logs.groupBy(key).agg(
        count_rows().alias("request_count"),
        F.avg("response_time").alias("avg_response_time"),
    )


def response_time_metrics(logs: DataFrame, exact: bool = False, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per endpoint: request count, mean latency, p95 and p99 latency.

    The default percentiles are approximate: one mergeable quantile sketch per
    group whose rank error is at most n / ``accuracy``. ``exact=True`` gives the
    discrete percentiles at rank ceil(q * n) from a latency histogram.
    """
    if exact:
        return latency_profile(logs, ["endpoint"], (95, 99))
    quantiles = F.percentile_approx("response_time", [0.95, 0.99], accuracy)
    return (
        logs.groupBy("endpoint")
        .agg(
            count_rows().alias("request_count"),
            F.avg("response_time").alias("avg_response_time"),
            quantiles.alias("_q"),
        )
        .select(
            "endpoint",
            "request_count",
            "avg_response_time",
            F.col("_q")[0].alias("p95_response_time"),
            F.col("_q")[1].alias("p99_response_time"),
        )
    )


def _exact_percentiles_sql(key: str, pcts: tuple[int, ...]) -> str:
    picks = ",\n       ".join(
        f"max(CASE WHEN rn = ({q} * n + 99) // 100 THEN response_time END) AS p{q}_response_time" for q in pcts
    )
    return f"""
  SELECT {key}, {picks}
  FROM (SELECT {key}, response_time,
               row_number() OVER (PARTITION BY {key} ORDER BY response_time) AS rn,
               count(*) OVER (PARTITION BY {key}) AS n
        FROM request_log WHERE response_time IS NOT NULL) ranked
  GROUP BY {key}"""


RESPONSE_TIME_METRICS_EXACT_SQL = f"""
WITH base AS (
  SELECT endpoint, count(*) AS request_count, avg(response_time) AS avg_response_time
  FROM request_log GROUP BY endpoint),
pct AS ({_exact_percentiles_sql("endpoint", (95, 99))})
SELECT b.endpoint, b.request_count, b.avg_response_time,
       CAST(p.p95_response_time AS INTEGER) AS p95_response_time,
       CAST(p.p99_response_time AS INTEGER) AS p99_response_time
FROM base b LEFT JOIN pct p ON b.endpoint IS NOT DISTINCT FROM p.endpoint
"""


def service_errors(logs: DataFrame) -> DataFrame:
    """Per service: total rows, rows with level exactly ERROR, and their percentage."""
    return (
        logs.groupBy("service")
        .agg(count_rows().alias("total_requests"), count_errors().alias("error_count"))
        .withColumn("error_rate", percent("error_count", "total_requests"))
    )


SERVICE_ERRORS_SQL = """
SELECT service, count(*) AS total_requests,
       count(*) FILTER (WHERE level = 'ERROR') AS error_count,
       (count(*) FILTER (WHERE level = 'ERROR'))::DOUBLE / count(*) * 100 AS error_rate
FROM request_log GROUP BY service
"""


def region_traffic(logs: DataFrame) -> DataFrame:
    """Per region: request count and mean latency."""
    return traffic_by(logs, "region")


REGION_TRAFFIC_SQL = """
SELECT region, count(*) AS request_count, avg(response_time) AS avg_response_time
FROM request_log GROUP BY region
"""


def hourly_traffic(logs: DataFrame) -> DataFrame:
    """Per UTC hour of day, pooled across dates: count and mean latency, in hour order."""
    return traffic_by(with_hour(logs), "hour").orderBy(F.col("hour").asc_nulls_last())


HOURLY_TRAFFIC_SQL = f"""
SELECT {SQL_UTC_HOUR} AS hour, count(*) AS request_count, avg(response_time) AS avg_response_time
FROM request_log GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def top_by(logs: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` values of ``key`` with most rows; ties by ascending key, null first.

    The sort plus limit plans as a per-partition top-k followed by a merge of
    k rows per partition, never a full sort.
    """
    return (
        logs.groupBy(key)
        .agg(count_rows().alias("request_count"))
        .orderBy(F.col("request_count").desc(), F.col(key).asc_nulls_first())
        .limit(n)
    )


def top_users(logs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the most requests."""
    return top_by(logs, "user_id", n)


TOP_USERS_SQL = """
SELECT user_id, count(*) AS request_count FROM request_log
GROUP BY user_id ORDER BY request_count DESC, user_id ASC NULLS FIRST LIMIT 100
"""


def top_ips(logs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` client addresses with the most requests, as stored."""
    return top_by(logs, "ip", n)


TOP_IPS_SQL = """
SELECT ip, count(*) AS request_count FROM request_log
GROUP BY ip ORDER BY request_count DESC, ip ASC NULLS FIRST LIMIT 100
"""


def rank_users(top: DataFrame) -> DataFrame:
    """Number an already limited top-users frame 1, 2, ... by count, then user id.

    The frame holds at most the top-k rows, so the unpartitioned window sorts
    only those rows.
    """
    order = Window.orderBy(F.col("request_count").desc(), F.col("user_id").asc_nulls_first())
    return top.select(F.row_number().over(order).alias("rank"), "user_id", "request_count")


RANK_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY request_count DESC, user_id ASC NULLS FIRST) AS INTEGER) AS rank,
       user_id, request_count
FROM (SELECT user_id, count(*) AS request_count FROM request_log GROUP BY user_id
      ORDER BY request_count DESC, user_id ASC NULLS FIRST LIMIT 100) t
"""


def endpoint_report(logs: DataFrame) -> DataFrame:
    """Per endpoint: count, mean latency, exact p95 latency, errors and error rate."""
    prof = latency_profile(logs, ["endpoint"], (95,), with_errors=True)
    return prof.select(
        "endpoint", "request_count", "avg_response_time", "p95_response_time", "error_count", "error_rate"
    )


ENDPOINT_REPORT_SQL = f"""
WITH base AS (
  SELECT endpoint, count(*) AS request_count, avg(response_time) AS avg_response_time,
         count(*) FILTER (WHERE level = 'ERROR') AS error_count
  FROM request_log GROUP BY endpoint),
pct AS ({_exact_percentiles_sql("endpoint", (95,))})
SELECT b.endpoint, b.request_count, b.avg_response_time,
       CAST(p.p95_response_time AS INTEGER) AS p95_response_time, b.error_count,
       b.error_count::DOUBLE / b.request_count * 100 AS error_rate
FROM base b LEFT JOIN pct p ON b.endpoint IS NOT DISTINCT FROM p.endpoint
"""


def summary_report(logs: DataFrame) -> DataFrame:
    """One-row data check: volume, errors, warnings, distinct users and IPs, latency, time range."""
    total = count_rows()
    errors = count_errors()
    warns = F.count_if(F.col("level") == F.lit("WARN"))
    return logs.agg(
        total.alias("total_requests"),
        errors.alias("error_count"),
        percent(errors, total).alias("error_pct"),
        warns.alias("warn_count"),
        percent(warns, total).alias("warn_pct"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("ip").alias("unique_ips"),
        F.avg("response_time").alias("avg_response_time"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


SUMMARY_REPORT_SQL = """
SELECT count(*) AS total_requests,
       count(*) FILTER (WHERE level = 'ERROR') AS error_count,
       (count(*) FILTER (WHERE level = 'ERROR'))::DOUBLE / nullif(count(*), 0) * 100 AS error_pct,
       count(*) FILTER (WHERE level = 'WARN') AS warn_count,
       (count(*) FILTER (WHERE level = 'WARN'))::DOUBLE / nullif(count(*), 0) * 100 AS warn_pct,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT ip) AS unique_ips,
       avg(response_time) AS avg_response_time,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM request_log
"""


def distinct_users(logs: DataFrame) -> DataFrame:
    """The exact set of user ids, null included when present."""
    return logs.select("user_id").distinct()


DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM request_log"


def distinct_ips(logs: DataFrame) -> DataFrame:
    """The exact set of client address values, byte for byte, null included."""
    return logs.select("ip").distinct()


DISTINCT_IPS_SQL = "SELECT DISTINCT ip FROM request_log"


def user_exists(logs: DataFrame, user: int | None = 42) -> DataFrame:
    """One row: whether any row has ``user_id`` equal to ``user``.

    The equality filter reaches the Parquet scan, so row groups whose min/max
    statistics exclude the user are skipped.
    """
    if user is None:
        hits = logs.where(F.lit(False))
    else:
        hits = logs.where(F.col("user_id") == F.lit(user))
    return hits.agg((count_rows() > 0).alias("found")).select(
        F.lit(user).cast("long").alias("user"), "found"
    )


USER_EXISTS_SQL = """
SELECT CAST(42 AS BIGINT) AS "user", count(*) > 0 AS found FROM request_log WHERE user_id = 42
"""


def ip_suffix_count(logs: DataFrame, octet: int = 100) -> DataFrame:
    """One row: rows whose ip text ends with a dot and exactly ``octet``'s digits.

    The suffix test is a pushed-down string predicate; only the ip column is read.
    """
    hits = logs.where(F.col("ip").endswith(f".{octet}"))
    return hits.agg(count_rows().alias("match_count")).select(
        F.lit(octet).cast("int").alias("octet"), "match_count"
    )


IP_SUFFIX_COUNT_SQL = """
SELECT CAST(100 AS INTEGER) AS octet, count(*) AS match_count FROM request_log WHERE suffix(ip, '.100')
"""
