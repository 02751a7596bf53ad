"""Further breakdowns of the log fact table: by pairs of keys, by day or clock
hour, by status, error code, warning phrase, latency bucket and address octet.

All are grouped aggregations with partial aggregation before the shuffle.
Shares of a grand total use a scalar subquery for the total, which Spark runs
once and inlines; no cross join and no single-partition window is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import (
    MICROS_PER_HOUR,
    count_errors,
    count_rows,
    is_ipv4,
    last_octet,
    percent,
    utc_date,
    utc_hour,
    utc_hour_start,
)
from logsift.operators.latency import exact_percentile_per_group, latency_profile
from logsift.operators.reports import SQL_UTC_HOUR, _exact_percentiles_sql
from logsift.sources.json_lines import parse_warn_detail
from logsift.sources.tables import stored

# UTC calendar date in DuckDB SQL, independent of the DuckDB time zone.
SQL_UTC_DATE = 'CAST(timezone(\'UTC\', "timestamp") AS DATE)'


def _share_of_total(grouped: DataFrame, count_col: str = "request_count") -> DataFrame:
    total = grouped.select(F.sum(count_col)).scalar()
    return grouped.withColumn("share_pct", percent(count_col, total))


def daily_service_health(logs: DataFrame) -> DataFrame:
    """Per UTC day and service: requests, errors, error rate, mean and exact p95 latency."""
    prof = latency_profile(logs.withColumn("day", utc_date("timestamp")), ["day", "service"], (95,), with_errors=True)
    return prof.select(
        "day", "service", "request_count", "error_count", "error_rate", "avg_response_time", "p95_response_time"
    )


DAILY_SERVICE_HEALTH_SQL = f"""
WITH logs AS (SELECT *, {SQL_UTC_DATE} AS day FROM request_log),
base AS (SELECT day, service, count(*) AS request_count,
                count(*) FILTER (WHERE level = 'ERROR') AS error_count,
                avg(response_time) AS avg_response_time
         FROM logs GROUP BY day, service),
pct AS (SELECT day, service, max(CASE WHEN rn = (95 * n + 99) // 100 THEN response_time END) AS p95
        FROM (SELECT day, service, response_time,
                     row_number() OVER (PARTITION BY day, service ORDER BY response_time) AS rn,
                     count(*) OVER (PARTITION BY day, service) AS n
              FROM logs WHERE response_time IS NOT NULL) r GROUP BY day, service)
SELECT b.day, b.service, b.request_count, b.error_count,
       b.error_count::DOUBLE / b.request_count * 100 AS error_rate, b.avg_response_time,
       CAST(p.p95 AS INTEGER) AS p95_response_time
FROM base b LEFT JOIN pct p ON b.day IS NOT DISTINCT FROM p.day AND b.service IS NOT DISTINCT FROM p.service
"""


def _traffic_with_errors(logs: DataFrame, keys: list) -> DataFrame:
    return (
        logs.groupBy(*keys)
        .agg(
            count_rows().alias("request_count"),
            count_errors().alias("error_count"),
            F.avg("response_time").alias("avg_response_time"),
        )
        .withColumn("error_rate", percent("error_count", "request_count"))
    )


def endpoint_service_matrix(logs: DataFrame) -> DataFrame:
    """Requests, errors and mean latency for every (service, endpoint) pair that occurs."""
    return _traffic_with_errors(logs, ["service", "endpoint"]).select(
        "service", "endpoint", "request_count", "error_count", "error_rate", "avg_response_time"
    )


ENDPOINT_SERVICE_MATRIX_SQL = """
SELECT service, endpoint, count(*) AS request_count,
       count(*) FILTER (WHERE level = 'ERROR') AS error_count,
       (count(*) FILTER (WHERE level = 'ERROR'))::DOUBLE / count(*) * 100 AS error_rate,
       avg(response_time) AS avg_response_time
FROM request_log GROUP BY service, endpoint
"""


def hourly_buckets(logs: DataFrame) -> DataFrame:
    """Traffic, errors and mean latency per UTC clock hour of the timeline."""
    return _traffic_with_errors(logs.withColumn("bucket_start", utc_hour_start("timestamp")), ["bucket_start"]).select(
        "bucket_start", "request_count", "error_count", "error_rate", "avg_response_time"
    )


HOURLY_BUCKETS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS bucket_start,
       count(*) AS request_count,
       count(*) FILTER (WHERE level = 'ERROR') AS error_count,
       (count(*) FILTER (WHERE level = 'ERROR'))::DOUBLE / count(*) * 100 AS error_rate,
       avg(response_time) AS avg_response_time
FROM request_log GROUP BY 1
"""


def region_hour_heatmap(logs: DataFrame) -> DataFrame:
    """Requests and mean latency per region and UTC hour of day."""
    return (
        logs.withColumn("hour", utc_hour("timestamp"))
        .groupBy("region", "hour")
        .agg(count_rows().alias("request_count"), F.avg("response_time").alias("avg_response_time"))
    )


REGION_HOUR_HEATMAP_SQL = f"""
SELECT region, {SQL_UTC_HOUR} AS hour, count(*) AS request_count, avg(response_time) AS avg_response_time
FROM request_log GROUP BY 1, 2
"""


def status_code_breakdown(logs: DataFrame) -> DataFrame:
    """Rows per (level, status_code) and their share of all rows."""
    grouped = logs.groupBy("level", "status_code").agg(count_rows().alias("request_count"))
    return _share_of_total(grouped)


STATUS_CODE_BREAKDOWN_SQL = """
SELECT level, status_code, count(*) AS request_count,
       count(*)::DOUBLE / (SELECT count(*) FROM request_log) * 100 AS share_pct
FROM request_log GROUP BY level, status_code
"""


def error_code_breakdown(logs: DataFrame) -> DataFrame:
    """Error rows per (service, error_code) and their share of the service's errors."""
    grouped = (
        logs.where(F.col("level") == F.lit("ERROR"))
        .groupBy("service", "error_code")
        .agg(count_rows().alias("error_count"))
    )
    service_total = F.sum("error_count").over(Window.partitionBy("service"))
    return grouped.withColumn("share_pct", percent("error_count", service_total))


ERROR_CODE_BREAKDOWN_SQL = """
SELECT service, error_code, count(*) AS error_count,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY service) * 100 AS share_pct
FROM request_log WHERE level = 'ERROR' GROUP BY service, error_code
"""


def warn_phrase_counts(logs: DataFrame) -> DataFrame:
    """How often each warning phrase occurs in WARN rows.

    occurrences counts array elements (a phrase twice in one row counts twice);
    rows counts rows containing the phrase, found in the same pass by marking
    each element that is the first occurrence of its phrase in its array.
    """
    phrases = logs.where(F.col("level") == F.lit("WARN")).select(parse_warn_detail("warn_detail").alias("phrases"))
    exploded = phrases.select("phrases", F.posexplode("phrases").alias("pos", "phrase"))
    first = F.array_position("phrases", F.col("phrase")) == F.col("pos") + 1
    return exploded.groupBy("phrase").agg(
        count_rows().alias("occurrences"), F.count_if(first).alias("rows")
    )


def latency_histogram(logs: DataFrame, bounds: tuple[int, ...] = (0, 100, 250, 500, 1000, 2500, 5000, 10000)) -> DataFrame:
    """Rows per endpoint and latency bucket; null and negative latencies left out.

    A value falls in the bucket with the largest lower bound at most the value;
    bucket_hi is the next bound, null for the last bucket.
    """
    rt = F.col("response_time")
    # Test the largest bound first, so the first match is the right bucket.
    lo_expr = None
    hi_expr = None
    for i in range(len(bounds) - 1, -1, -1):
        b = bounds[i]
        nxt = F.lit(bounds[i + 1]).cast("int") if i + 1 < len(bounds) else F.lit(None).cast("int")
        lo_expr = (F.when(rt >= b, F.lit(b)) if lo_expr is None else lo_expr.when(rt >= b, F.lit(b)))
        hi_expr = (F.when(rt >= b, nxt) if hi_expr is None else hi_expr.when(rt >= b, nxt))
    return (
        logs.where(rt >= 0)
        .groupBy("endpoint", lo_expr.cast("int").alias("bucket_lo"), hi_expr.cast("int").alias("bucket_hi"))
        .agg(count_rows().alias("request_count"))
    )


LATENCY_HISTOGRAM_SQL = """
SELECT endpoint,
       CAST(CASE WHEN response_time >= 10000 THEN 10000 WHEN response_time >= 5000 THEN 5000
            WHEN response_time >= 2500 THEN 2500 WHEN response_time >= 1000 THEN 1000
            WHEN response_time >= 500 THEN 500 WHEN response_time >= 250 THEN 250
            WHEN response_time >= 100 THEN 100 ELSE 0 END AS INTEGER) AS bucket_lo,
       CAST(CASE WHEN response_time >= 10000 THEN NULL WHEN response_time >= 5000 THEN 10000
            WHEN response_time >= 2500 THEN 5000 WHEN response_time >= 1000 THEN 2500
            WHEN response_time >= 500 THEN 1000 WHEN response_time >= 250 THEN 500
            WHEN response_time >= 100 THEN 250 ELSE 100 END AS INTEGER) AS bucket_hi,
       count(*) AS request_count
FROM request_log WHERE response_time >= 0 GROUP BY 1, 2, 3
"""

# The DuckDB form of ``last_octet``: digits only after the last dot, 0..255.
SQL_LAST_OCTET = (
    "CASE WHEN contains(ip, '.') AND regexp_full_match(split_part(ip, '.', -1), '[0-9]{1,3}') "
    "AND CAST(split_part(ip, '.', -1) AS INTEGER) <= 255 THEN CAST(split_part(ip, '.', -1) AS INTEGER) END"
)


def ip_last_octets(logs: DataFrame) -> DataFrame:
    """Per distinct ip value: its last octet (or null) and its row count."""
    return (
        logs.groupBy("ip")
        .agg(count_rows().alias("request_count"))
        .select("ip", last_octet("ip").alias("last_octet"), "request_count")
    )


IP_LAST_OCTETS_SQL = f"""
SELECT ip, {SQL_LAST_OCTET} AS last_octet, count(*) AS request_count FROM request_log GROUP BY ip
"""


def ip_octet_traffic(logs: DataFrame) -> DataFrame:
    """Rows and distinct addresses per last octet; no octet is a group of its own."""
    return logs.groupBy(last_octet("ip").alias("last_octet")).agg(
        count_rows().alias("request_count"), F.count_distinct("ip").alias("distinct_ips")
    )


IP_OCTET_TRAFFIC_SQL = f"""
SELECT {SQL_LAST_OCTET} AS last_octet, count(*) AS request_count, count(DISTINCT ip) AS distinct_ips
FROM request_log GROUP BY 1
"""


def distinct_users_per_endpoint(logs: DataFrame) -> DataFrame:
    """Per endpoint: rows and distinct non-null user ids."""
    return logs.groupBy("endpoint").agg(
        count_rows().alias("request_count"), F.count_distinct("user_id").alias("distinct_users")
    )


DISTINCT_USERS_PER_ENDPOINT_SQL = """
SELECT endpoint, count(*) AS request_count, count(DISTINCT user_id) AS distinct_users
FROM request_log GROUP BY endpoint
"""


def user_activity_profile(logs: DataFrame) -> DataFrame:
    """Per user: volume, errors, distinct IPs and endpoints, mean latency, active range."""
    return logs.groupBy("user_id").agg(
        count_rows().alias("request_count"),
        count_errors().alias("error_count"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.count_distinct("endpoint").alias("distinct_endpoints"),
        F.avg("response_time").alias("avg_response_time"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


USER_ACTIVITY_PROFILE_SQL = """
SELECT user_id, count(*) AS request_count, count(*) FILTER (WHERE level = 'ERROR') AS error_count,
       count(DISTINCT ip) AS distinct_ips, count(DISTINCT endpoint) AS distinct_endpoints,
       avg(response_time) AS avg_response_time, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM request_log GROUP BY user_id
"""


def ip_user_fanout(logs: DataFrame) -> DataFrame:
    """Per ip value: rows, distinct users and distinct regions sharing it."""
    return logs.groupBy("ip").agg(
        count_rows().alias("request_count"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("region").alias("distinct_regions"),
    )


IP_USER_FANOUT_SQL = """
SELECT ip, count(*) AS request_count, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT region) AS distinct_regions
FROM request_log GROUP BY ip
"""


def slow_request_outliers(logs: DataFrame) -> DataFrame:
    """Every row slower than the exact p99 latency of its own endpoint.

    The per-endpoint p99 table is stored first. Spark then knows that it is small and
    broadcasts it, so the log side is streamed without a shuffle. A null endpoint is
    matched null-safely as its own group.
    """
    p99 = stored(exact_percentile_per_group(logs, ["endpoint"], 99, "endpoint_p99"), "endpoint_p99")
    joined = logs.join(p99.withColumnRenamed("endpoint", "_ep"), logs["endpoint"].eqNullSafe(F.col("_ep")))
    return joined.where(F.col("response_time") > F.col("endpoint_p99")).drop("_ep")


SLOW_REQUEST_OUTLIERS_SQL = f"""
WITH pct AS ({_exact_percentiles_sql("endpoint", (99,))})
SELECT l.*, CAST(p.p99_response_time AS INTEGER) AS endpoint_p99
FROM request_log l JOIN pct p ON l.endpoint IS NOT DISTINCT FROM p.endpoint
WHERE l.response_time > p.p99_response_time
"""


def ip_subnet_traffic(logs: DataFrame) -> DataFrame:
    """Requests, errors, distinct users and addresses per client /24 subnet.

    The subnet is the first three parts of a canonical dotted IPv4 address
    (``10.40.0``); any other address text, and a null address, falls in the null
    subnet.
    """
    subnet = F.when(is_ipv4("ip"), F.regexp_extract("ip", r"^(\d+\.\d+\.\d+)\.", 1))
    return logs.groupBy(subnet.alias("subnet")).agg(
        count_rows().alias("request_count"),
        count_errors().alias("error_count"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("ip").alias("distinct_ips"),
    )


IP_SUBNET_TRAFFIC_SQL = """
SELECT CASE WHEN regexp_full_match(ip,
         '(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])')
       THEN regexp_extract(ip, '^([0-9]+\\.[0-9]+\\.[0-9]+)\\.', 1) END AS subnet,
       count(*) AS request_count, count(*) FILTER (WHERE level = 'ERROR') AS error_count,
       count(DISTINCT user_id) AS distinct_users, count(DISTINCT ip) AS distinct_ips
FROM request_log GROUP BY 1
"""


def status_class_trend(logs: DataFrame) -> DataFrame:
    """Requests per UTC clock hour by HTTP status class (2xx, 3xx, 4xx, 5xx, other)."""
    code = F.col("status_code")
    klass = F.when(code.between(200, 599), F.concat((code / 100).cast("int").cast("string"), F.lit("xx"))).otherwise(
        F.lit("other")
    )
    return logs.groupBy(utc_hour_start("timestamp").alias("bucket_start"), klass.alias("status_class")).agg(
        count_rows().alias("request_count")
    )


STATUS_CLASS_TREND_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS bucket_start,
       CASE WHEN status_code BETWEEN 200 AND 599 THEN CAST(status_code // 100 AS VARCHAR) || 'xx' ELSE 'other' END
         AS status_class,
       count(*) AS request_count
FROM request_log GROUP BY 1, 2
"""


def endpoint_p95_day_over_day(logs: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: exact p95 latency and its change from the endpoint's previous day.

    The p95 comes from the latency histogram; the previous day is the latest
    earlier day on which the endpoint had latencies (null on its first day).
    Rows without a timestamp are left out.
    """
    dated = logs.where(F.col("timestamp").isNotNull()).withColumn("day", utc_date("timestamp"))
    daily = latency_profile(dated, ["endpoint", "day"], (95,), with_mean=False)
    order = Window.partitionBy("endpoint").orderBy("day")
    previous = F.last("p95_response_time", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return daily.select(
        "endpoint",
        "day",
        "request_count",
        "p95_response_time",
        previous.alias("previous_p95"),
        (F.col("p95_response_time") - previous).alias("p95_change"),
    )


ENDPOINT_P95_DAY_OVER_DAY_SQL = f"""
WITH logs AS (SELECT *, {SQL_UTC_DATE} AS day FROM request_log WHERE "timestamp" IS NOT NULL),
base AS (SELECT endpoint, day, count(*) AS request_count FROM logs GROUP BY endpoint, day),
pct AS (SELECT endpoint, day, max(CASE WHEN rn = (95 * n + 99) // 100 THEN response_time END) AS p95
        FROM (SELECT endpoint, day, response_time,
                     row_number() OVER (PARTITION BY endpoint, day ORDER BY response_time) AS rn,
                     count(*) OVER (PARTITION BY endpoint, day) AS n
              FROM logs WHERE response_time IS NOT NULL) r GROUP BY endpoint, day),
joined AS (SELECT b.endpoint, b.day, b.request_count, CAST(p.p95 AS INTEGER) AS p95_response_time
           FROM base b LEFT JOIN pct p ON b.endpoint IS NOT DISTINCT FROM p.endpoint AND b.day = p.day)
SELECT endpoint, day, request_count, p95_response_time,
       lag(p95_response_time IGNORE NULLS) OVER (PARTITION BY endpoint ORDER BY day) AS previous_p95,
       p95_response_time - lag(p95_response_time IGNORE NULLS) OVER (PARTITION BY endpoint ORDER BY day) AS p95_change
FROM joined
"""


def error_budget_burn(logs: DataFrame, target_success_pct: float = 99.0) -> DataFrame:
    """Per service and UTC clock hour: error-budget burn over the last 1 and 6 hours.

    The error budget is the share of requests allowed to fail, ``100 -
    target_success_pct`` percent. A burn rate is the error rate of a window
    divided by that budget: 1 spends the budget exactly, above 1 spends it early.
    The 6-hour window covers the hour and the five clock hours before it.
    Hourly totals are aggregated first; the rolling sum then runs per service over
    at most 24 rows a day. Rows without a timestamp are left out.
    """
    budget = 100.0 - target_success_pct
    hourly = (
        logs.where(F.col("timestamp").isNotNull())
        .groupBy("service", utc_hour_start("timestamp").alias("bucket_start"))
        .agg(count_rows().alias("request_count"), count_errors().alias("error_count"))
    )
    six_hours = (
        Window.partitionBy("service")
        .orderBy(F.unix_micros("bucket_start"))
        .rangeBetween(-5 * MICROS_PER_HOUR, 0)
    )
    return hourly.select(
        "service",
        "bucket_start",
        "request_count",
        "error_count",
        (percent("error_count", "request_count") / F.lit(budget)).alias("burn_rate_1h"),
        (percent(F.sum("error_count").over(six_hours), F.sum("request_count").over(six_hours)) / F.lit(budget)).alias(
            "burn_rate_6h"
        ),
    )


# The same report for the default target of 99% success (a 1% error budget).
ERROR_BUDGET_BURN_SQL = """
WITH hourly AS (
  SELECT service, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS bucket_start,
         count(*) AS request_count, count(*) FILTER (WHERE level = 'ERROR') AS error_count
  FROM request_log WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT service, bucket_start, request_count, error_count,
       error_count::DOUBLE / request_count * 100 / 1.0 AS burn_rate_1h,
       (sum(error_count) OVER w)::DOUBLE / (sum(request_count) OVER w) * 100 / 1.0 AS burn_rate_6h
FROM hourly
WINDOW w AS (PARTITION BY service ORDER BY bucket_start RANGE BETWEEN INTERVAL 5 HOURS PRECEDING AND CURRENT ROW)
"""
