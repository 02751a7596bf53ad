"""User sessions: runs of a user's requests separated by gaps of 30 minutes or more.

Two requests in the same 30-minute bucket of time are less than 30 minutes
apart, so they always belong to the same session. Sessions are therefore built
in two steps:

1. a grouped aggregation per (user, 30-minute bucket) keeps the first and last
   request time and the count. It has partial aggregation, so a user making a
   third of all requests costs one row per bucket and task, and a stream adds up
   what its micro-batches found;
2. per user, the bucket summaries (at most 48 a day) are ordered by time and a
   new session starts where the gap from the previous bucket's last request to
   this bucket's first is 30 minutes or more.

Step 2 reads only the summaries, so it is cheap enough to run whenever the live
result is read, and it sees late requests as soon as their bucket is updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import count_rows
from logsift.streaming.sinks import Summary

GAP_MINUTES = 30
_GAP_US = GAP_MINUTES * 60 * 1_000_000


def _with_user_time(events: DataFrame) -> DataFrame:
    return events.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())


def _bucket_summaries(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("user_id", F.window("timestamp", f"{GAP_MINUTES} minutes").alias("b"))
        .agg(
            F.min(F.unix_micros("timestamp")).alias("first_us"),
            F.max(F.unix_micros("timestamp")).alias("last_us"),
            count_rows().alias("request_count"),
        )
        .select("user_id", F.col("b.start").alias("bucket_start"), "first_us", "last_us", "request_count")
    )


def session_buckets(events: DataFrame) -> DataFrame:
    """Step 1: per user and 30-minute bucket, first and last request and count."""
    return _bucket_summaries(_with_user_time(events))


SESSION_BUCKETS = Summary(
    session_buckets, ["user_id", "bucket_start"], {"first_us": F.min, "last_us": F.max, "request_count": F.sum}
)


def sessions_from_buckets(buckets: DataFrame) -> DataFrame:
    """Step 2: join consecutive bucket summaries of a user into sessions.

    session_end is the last request time plus 30 minutes.
    """
    order = Window.partitionBy("user_id").orderBy("first_us")
    gap = F.col("first_us") - F.lag("last_us").over(order)
    starts = buckets.withColumn("_new", F.coalesce(gap >= _GAP_US, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_session").agg(
        F.timestamp_micros(F.min("first_us")).alias("session_start"),
        F.timestamp_micros(F.max("last_us") + F.lit(_GAP_US)).alias("session_end"),
        F.sum("request_count").cast("long").alias("request_count"),
    ).drop("_session")


def sessions_batch(events: DataFrame) -> DataFrame:
    """Sessions over a table of requests (null users and timestamps left out)."""
    return sessions_from_buckets(session_buckets(events))
