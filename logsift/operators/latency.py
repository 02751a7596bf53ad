"""Latency measures per group, with exact discrete percentiles.

An exact percentile needs the ordered values of its group. Collecting them per
group (``percentile_disc``) puts a whole hot group into one task's memory.
Instead the log is first reduced to a histogram, one row per
``(group, response_time)`` with its row count; map-side partial aggregation
shrinks even a group that holds a third of all rows to at most one row per
distinct latency value. A running sum over the histogram, ordered by latency,
then finds the first value whose cumulative count reaches ``ceil(p * n)``.
Counts, means and error counts come out of the same histogram, so a full
endpoint report costs one scan and two small shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import ceil_rank, count_errors, count_rows, percent

_ROWS = "_rows"
_ERRORS = "_errors"
_CUM = "_cum"
_N = "_n"


def latency_histogram_counts(logs: DataFrame, keys: Sequence[str | Column], with_errors: bool = False) -> DataFrame:
    """Rows (and optionally ERROR rows) per group and latency value, nulls included."""
    aggs = [count_rows().alias(_ROWS)]
    if with_errors:
        aggs.append(count_errors().alias(_ERRORS))
    return logs.groupBy(*keys, "response_time").agg(*aggs)


def latency_profile(
    logs: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (95,),
    *,
    with_errors: bool = False,
    with_mean: bool = True,
) -> DataFrame:
    """Per group of ``keys``: request_count, avg_response_time and exact percentiles.

    ``percentiles`` are whole percents; ``p<q>_response_time`` is the value at
    1-based position ceil(q/100 * n) among the group's n non-null latencies in
    ascending order, null when n is 0. With ``with_errors`` the result also has
    error_count (level exactly ERROR) and error_rate in percent. Null keys form
    their own groups.
    """
    rt = F.col("response_time")
    hist = latency_histogram_counts(logs, keys, with_errors)
    valued = F.when(rt.isNotNull(), F.col(_ROWS)).otherwise(F.lit(0))
    group = Window.partitionBy(*keys)
    running = group.orderBy(rt.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn(_CUM, F.sum(valued).over(running)).withColumn(_N, F.sum(valued).over(group))

    aggs = [F.sum(_ROWS).alias("request_count")]
    if with_mean:
        total = F.sum(rt.cast("long") * F.col(_ROWS)).cast("double")
        aggs.append(F.try_divide(total, F.sum(valued)).alias("avg_response_time"))
    for q in percentiles:
        hit = rt.isNotNull() & (F.col(_CUM) >= ceil_rank(F.col(_N), q))
        aggs.append(F.min(F.when(hit, rt)).alias(f"p{q}_response_time"))
    if with_errors:
        aggs.append(F.sum(_ERRORS).alias("error_count"))
    out = hist.groupBy(*keys).agg(*aggs)
    if with_errors:
        out = out.withColumn("error_rate", percent("error_count", "request_count"))
    return out


def exact_percentile_per_group(logs: DataFrame, keys: Sequence[str], pct: int, name: str) -> DataFrame:
    """Only the exact ``pct`` percentile of response_time per group, as column ``name``."""
    prof = latency_profile(logs, keys, (pct,), with_mean=False)
    return prof.select(*keys, F.col(f"p{pct}_response_time").alias(name))
