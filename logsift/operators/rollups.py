"""Small stored summaries that answer questions about any span of time without rereading the log.

Each run summarizes only its new rows and adds them to a warehouse table; summaries of the
same hour or day are merged when they are read. A run that stops can run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import count_rows, utc_date, utc_hour_start
from logsift.sources.warehouse import Warehouse

#: Sizes of the quantile sketches (rank error about 0.25%) and of the visitor sketches (2^14 ids, about 0.8%).
_QUANTILE_SIZE, _VISITOR_BITS = 2048, 14


def add_latencies(warehouse: Warehouse, logs: DataFrame, run: str) -> None:
    """Summarize new log rows per endpoint and UTC hour in the table ``latency_hours``."""
    latency = F.col("response_time")
    hours = logs.where(F.col("timestamp").isNotNull()).groupBy("endpoint", utc_hour_start("timestamp").alias("hour"))
    summary = hours.agg(
        count_rows().alias("requests"),
        F.count(latency).alias("latencies"),
        F.sum(latency.cast("long")).alias("total"),
        F.kll_sketch_agg_bigint(latency.cast("long"), F.lit(_QUANTILE_SIZE)).alias("sketch"),
    )
    warehouse.write(run, {"latency_hours": summary})
    warehouse.switch(run, add=["latency_hours"])


def latency_of_spans(warehouse: Warehouse, spans: Sequence[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Requests, mean and p50, p95 and p99 latency per endpoint in each span of whole hours, from the summaries alone.

    A span includes its start and not its end; spans may overlap. Percentiles are observed
    latencies with a rank error well below 1%.
    """
    known = F.array(*(F.struct(F.lit(start).alias("span_start"), F.lit(end).alias("span_end")) for start, end in spans))
    inside = F.filter(known, lambda span: (span["span_start"] <= F.col("hour")) & (F.col("hour") < span["span_end"]))
    hours = warehouse.read("latency_hours").select("*", F.inline(inside))
    merged = hours.groupBy("span_start", "span_end", "endpoint").agg(
        F.sum("requests").alias("request_count"),
        F.try_divide(F.sum("total").cast("double"), F.sum("latencies")).alias("avg_response_time"),
        F.sum("latencies").alias("latencies"),
        F.kll_merge_agg_bigint("sketch", F.lit(_QUANTILE_SIZE)).alias("sketch"),
    )
    percentiles = [
        F.when(F.col("latencies") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(pct / 100))).cast("int").alias(f"p{pct}_response_time")
        for pct in (50, 95, 99)
    ]
    return merged.select("span_start", "span_end", "endpoint", "request_count", "avg_response_time", *percentiles)


def add_visitors(warehouse: Warehouse, requests: DataFrame, run: str) -> None:
    """Summarize who visited on each UTC day in the table ``visitor_days``, in at most about 130 KB a day."""
    known = requests.where(F.col("visitor_id").isNotNull() & F.col("timestamp").isNotNull())
    days = known.groupBy(utc_date("timestamp").alias("day")).agg(F.theta_sketch_agg("visitor_id", _VISITOR_BITS).alias("visitors"))
    warehouse.write(run, {"visitor_days": days})
    warehouse.switch(run, add=["visitor_days"])


def returning_visitors(warehouse: Warehouse) -> DataFrame:
    """For each pair of days with visitors: those of the first, and how many came on the later one too, both estimated.

    Works on one summary per calendar day.
    """
    days = warehouse.read("visitor_days").groupBy("day").agg(F.theta_union_agg("visitors", _VISITOR_BITS).alias("visitors"))
    first = days.select(F.col("day").alias("first_day"), F.col("visitors").alias("first"))
    later = days.select(F.col("day").alias("later_day"), F.col("visitors").alias("later"))
    return first.join(later, F.col("first_day") < F.col("later_day")).select(
        "first_day",
        "later_day",
        F.theta_sketch_estimate("first").alias("first_day_visitors"),
        F.theta_sketch_estimate(F.theta_intersection("first", "later")).alias("returning_visitors"),
    )
