"""Joining the logs to the accounts dimension.

These are plain joins: Spark broadcasts the accounts while they are small and
otherwise shuffles both sides, splitting hot keys such as one account that makes a
large share of all requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import count_errors, count_rows, percent
from logsift.schema import LOG_FIELDS

ACCOUNT_COLUMNS = ["account_name", "tier", "home_region", "is_internal"]


def enrich_logs_with_accounts(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every log row, unchanged, with its account's name, tier, home region and internal flag."""
    dim = accounts.select("user_id", *ACCOUNT_COLUMNS)
    return logs.join(dim, "user_id", "left").select(*LOG_FIELDS, *ACCOUNT_COLUMNS)


ENRICH_LOGS_WITH_ACCOUNTS_SQL = """
SELECT l.*, a.account_name, a.tier, a.home_region, a.is_internal
FROM request_log l LEFT JOIN accounts a ON l.user_id = a.user_id
"""


def account_tier_traffic(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Traffic, errors, latency and distinct users per account tier (null: unknown or no account)."""
    dim = accounts.select("user_id", "tier")
    joined = logs.select("user_id", "level", "response_time").join(dim, "user_id", "left")
    return (
        joined.groupBy("tier")
        .agg(
            count_rows().alias("request_count"),
            count_errors().alias("error_count"),
            F.avg("response_time").alias("avg_response_time"),
            F.count_distinct("user_id").alias("distinct_users"),
        )
        .select(
            "tier",
            "request_count",
            "error_count",
            percent("error_count", "request_count").alias("error_rate"),
            "avg_response_time",
            "distinct_users",
        )
    )


ACCOUNT_TIER_TRAFFIC_SQL = """
SELECT a.tier, count(*) AS request_count, count(*) FILTER (WHERE l.level = 'ERROR') AS error_count,
       (count(*) FILTER (WHERE l.level = 'ERROR'))::DOUBLE / count(*) * 100 AS error_rate,
       avg(l.response_time) AS avg_response_time, count(DISTINCT l.user_id) AS distinct_users
FROM request_log l LEFT JOIN accounts a ON l.user_id = a.user_id GROUP BY a.tier
"""


def orphan_user_requests(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """User ids in the logs with no account: their row count and first/last timestamp.

    The logs are aggregated per user first (partial aggregation absorbs hot
    users), so the anti join compares one row per distinct user.
    """
    per_user = logs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        count_rows().alias("request_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return per_user.join(accounts.select("user_id"), on="user_id", how="left_anti")


ORPHAN_USER_REQUESTS_SQL = """
SELECT user_id, count(*) AS request_count, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM request_log WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
GROUP BY user_id
"""


def account_first_day_activity(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account with a known sign-up time: its traffic in the 24 hours from then on.

    Every such account has one row, with no requests if none were logged in that time.
    Rows outside the first day are dropped before aggregating.
    """
    signed_up = accounts.where(F.col("created_at").isNotNull()).select("user_id", "created_at")
    activity = logs.select("user_id", "timestamp", "level", "response_time").join(signed_up, "user_id")
    in_first_day = activity.where(
        (F.col("timestamp") >= F.col("created_at"))
        & (F.col("timestamp") < F.col("created_at") + F.expr("INTERVAL 24 HOURS"))
    )
    per_user = in_first_day.groupBy("user_id").agg(
        count_rows().alias("request_count"),
        count_errors().alias("error_count"),
        F.avg("response_time").alias("avg_response_time"),
    )
    return signed_up.join(per_user, on="user_id", how="left").select(
        "user_id",
        "created_at",
        F.coalesce("request_count", F.lit(0)).alias("request_count"),
        F.coalesce("error_count", F.lit(0)).alias("error_count"),
        "avg_response_time",
    )


ACCOUNT_FIRST_DAY_ACTIVITY_SQL = """
SELECT a.user_id, a.created_at,
       count(l.user_id) AS request_count,
       count(l.user_id) FILTER (WHERE l.level = 'ERROR') AS error_count,
       avg(l.response_time) AS avg_response_time
FROM accounts a LEFT JOIN request_log l
  ON l.user_id = a.user_id AND l."timestamp" >= a.created_at AND l."timestamp" < a.created_at + INTERVAL 24 HOURS
WHERE a.created_at IS NOT NULL
GROUP BY a.user_id, a.created_at
"""
