"""Comparing the published serving tables with what the log says they should hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import ceil_rank
from logsift.operators.latency import latency_histogram_counts
from logsift.operators.reports import response_time_metrics
from logsift.operators.serving import BY_REPORT, decode_number, report_cells, standard_reports, with_row_key
from logsift.schema import CELL_KEY

#: Published percentiles may be this many percent of all ranks away from the exact one.
RANK_TOLERANCE = 1


def accepted_percentiles(logs: DataFrame, percentiles: tuple[int, ...] = (95, 99)) -> DataFrame:
    """The latencies of each endpoint that count as its p95 and p99: (row_key, qualifier, value).

    A latency counts if one of the ranks that it holds is near enough to the exact rank.
    """
    latency = F.col("response_time")
    counts = latency_histogram_counts(logs.where(latency.isNotNull()), ["endpoint"]).withColumnRenamed("_rows", "rows")
    group = Window.partitionBy("endpoint")
    last = F.sum("rows").over(group.orderBy("response_time").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select("endpoint", latency, last.alias("last"), (last - F.col("rows") + 1).alias("first"), F.sum("rows").over(group).alias("n"))

    def near(pct: int) -> Column:
        exact, away = 100 * ceil_rank(F.col("n"), pct), F.col("n") * RANK_TOLERANCE
        return (100 * F.col("first") <= exact + away) & (100 * F.col("last") >= exact - away)

    names = F.array_compact(F.array(*(F.when(near(pct), F.lit(f"p{pct}_response_time")) for pct in percentiles)))
    keyed = with_row_key(ranked, BY_REPORT["response_time_metrics"])
    return keyed.select("row_key", F.explode(names).alias("qualifier"), latency.cast("double").alias("value"))


def audit_cells(published: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per cell that is published, due by the log, or both, with both values as numbers.

    ``status`` is missing (due only), stale (published only), match or differs. Values
    match when both are null or differ by at most a billionth. A published p95 or p99
    matches as well when ``accepted_percentiles`` holds it, as the published reports
    use quantile sketches.
    """
    reports = standard_reports(logs) | {"response_time_metrics": response_time_metrics(logs, exact=True)}
    due = report_cells(reports).select(*CELL_KEY, F.struct(decode_number("value").alias("value")).alias("due"))
    there = published.select(*CELL_KEY, F.struct(decode_number("value").alias("value")).alias("published"))
    accepted = accepted_percentiles(logs).select(
        F.lit(BY_REPORT["response_time_metrics"].table_name).alias("table_name"), "row_key", "qualifier", F.col("value").alias("published_value"), F.lit(True).alias("accepted")
    )
    both = there.join(due, CELL_KEY, "full").select(
        *CELL_KEY, F.col("published.value").alias("published_value"), F.col("due.value").alias("due_value"), F.col("published").isNull().alias("missing"), F.col("due").isNull().alias("stale")
    )
    old, new = F.col("published_value"), F.col("due_value")
    close = F.abs(old - new) <= 1e-9 * F.greatest(F.abs(old), F.abs(new))
    status = (
        F.when(F.col("missing"), "missing")
        .when(F.col("stale"), "stale")
        .when((old.isNull() & new.isNull()) | close | F.col("accepted"), "match")
        .otherwise("differs")
    )
    judged = both.join(accepted, ["table_name", "row_key", "qualifier", "published_value"], "left")
    return judged.select(*CELL_KEY, "published_value", "due_value", status.alias("status"))
