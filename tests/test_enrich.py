"""The accounts joins."""

from __future__ import annotations

import datetime as dt

from logsift.operators import enrich


def test_shuffled_join_equals_broadcast_join(spark, odd):
    logs = spark.read.parquet(f"{odd}/request_log.parquet")
    accounts = spark.read.parquet(f"{odd}/accounts.parquet")
    rows = enrich.enrich_logs_with_accounts(logs, accounts).collect()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich.enrich_logs_with_accounts(logs, accounts)
        assert sorted(map(str, rows)) == sorted(map(str, shuffled.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_first_day_covers_every_account(spark):
    # Made-up accounts and requests: one signed up long before any request.
    day = lambda d, h=0: dt.datetime(2026, 3, d, h)
    accounts = spark.createDataFrame([(1, day(1)), (2, dt.datetime(2020, 1, 1)), (3, None)], "user_id long, created_at timestamp")
    logs = spark.createDataFrame(
        [(1, day(1, 5), "ERROR", 10), (1, day(2, 5), "INFO", 20), (2, day(1), "INFO", 5)],
        "user_id long, timestamp timestamp, level string, response_time int",
    )
    got = {r.user_id: (r.request_count, r.error_count) for r in enrich.account_first_day_activity(logs, accounts).collect()}
    assert got == {1: (1, 1), 2: (0, 0)}
