"""End-to-end streaming jobs over a landing folder.

Every job first runs (or resumes) the ingest stream from ``landing`` into the
ingested fact table under ``base``, then summarizes that table as a stream into
a changelog, and returns the current result. All
checkpoints live under ``base``, so calling a job again after new files have
landed, or after a crash, resumes where the last run committed: nothing is
lost or counted twice.

``available_now=True`` processes everything that has landed and stops, which
is how scheduled runs and tests drive the jobs; ``available_now=False`` with a
``processing_time`` keeps them running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logsift.schema import LOG_FIELDS
from logsift.streaming import ingest as ing
from logsift.streaming import sessions as ses
from logsift.streaming import sinks
from logsift.streaming import windows as win
from logsift.streaming.sources import INGESTED_SCHEMA, ingested_events
from logsift.streaming.sources import landed_lines as landed_lines_source


@dataclass
class StreamLayout:
    """Where one deployment keeps its tables and checkpoints."""

    base: str

    @property
    def table(self) -> str:
        return f"{self.base}/ingested"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/_checkpoints/{name}"

    def changelog(self, name: str) -> str:
        return f"{self.base}/changelogs/{name}"


def run_ingest(spark: SparkSession, landing: str, layout: StreamLayout, *, max_files_per_trigger: int | None = None) -> None:
    ing.ingest(spark, landing, layout.table, layout.checkpoint("ingest"), max_files_per_trigger=max_files_per_trigger)


def ingested_table(spark: SparkSession, landing: str, layout: StreamLayout, **options) -> DataFrame:
    """The typed fact rows with their file name and line number, each landed line once."""
    run_ingest(spark, landing, layout, **options)
    return spark.read.schema(INGESTED_SCHEMA).parquet(layout.table).select(*LOG_FIELDS, "file_name", "line_no")


# The summaries kept live over the ingested table, by changelog name.
LIVE_SUMMARIES = {
    "service_windows": win.SERVICE_WINDOWS,
    "endpoint_windows": win.ENDPOINT_WINDOWS,
    "user_hours": win.USER_HOURS,
    "late_lines": win.LATE_LINES,
    "session_buckets": ses.SESSION_BUCKETS,
}


def current(spark: SparkSession, layout: StreamLayout, name: str) -> DataFrame:
    """What a live summary has found so far."""
    return sinks.read_summary(spark, layout.changelog(name), LIVE_SUMMARIES[name])


def _summarize(spark: SparkSession, landing: str, layout: StreamLayout, name: str, max_files_per_trigger=None) -> DataFrame:
    run_ingest(spark, landing, layout, max_files_per_trigger=max_files_per_trigger)
    events = ingested_events(spark, layout.table)
    sinks.write_changelog(events, layout.changelog(name), layout.checkpoint(name), summary=LIVE_SUMMARIES[name])
    return current(spark, layout, name)


def service_error_windows(spark: SparkSession, landing: str, layout: StreamLayout, **options) -> DataFrame:
    """Requests and errors per service in 5-minute tumbling windows of request time."""
    return _summarize(spark, landing, layout, "service_windows", **options)


def error_spike_alerts(spark: SparkSession, landing: str, layout: StreamLayout, **options) -> DataFrame:
    """Alerts from the same service windows; each (window, service) appears once."""
    return win.error_spike_alerts(service_error_windows(spark, landing, layout, **options))


def endpoint_latency_windows(spark: SparkSession, landing: str, layout: StreamLayout, **options) -> DataFrame:
    """Count, mean and maximum latency per endpoint over 10-minute windows every 5 minutes."""
    return win.with_mean_latency(_summarize(spark, landing, layout, "endpoint_windows", **options))


def top_users_per_hour(spark: SparkSession, landing: str, layout: StreamLayout, n: int = 10, **options) -> DataFrame:
    """The ``n`` busiest users of each UTC clock hour, ranked by requests then user id."""
    return win.top_users_per_hour(_summarize(spark, landing, layout, "user_hours", **options), n)


def late_lines(spark: SparkSession, landing: str, layout: StreamLayout, **options) -> DataFrame:
    """Per landed file: lines, timed lines, lines over an hour older than the landing, largest delay."""
    return _summarize(spark, landing, layout, "late_lines", **options)


def user_sessions(spark: SparkSession, landing: str, layout: StreamLayout, **options) -> DataFrame:
    """Live sessions: bucket summaries kept by the stream, joined into sessions on read."""
    buckets = _summarize(spark, landing, layout, "session_buckets", **options)
    return ses.sessions_from_buckets(buckets).select("user_id", "session_start", "session_end", "request_count")


def distinct_lines(spark: SparkSession, landing: str, layout: StreamLayout, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct non-blank line text once, as its earliest landed copy."""
    sink = layout.changelog("distinct_lines")
    ing.dedupe_lines(spark, landing, sink, layout.checkpoint("distinct_lines"), max_files_per_trigger=max_files_per_trigger)
    return ing.distinct_lines_view(spark, sink)


def start_live(
    spark: SparkSession,
    landing: str,
    layout: StreamLayout,
    *,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> list:
    """Start the ingest stream and every live summary as continuously running queries.

    Each query triggers every ``processing_time`` and keeps its own checkpoint
    under ``layout``, so the set can be stopped and started again at any time.
    One bounded ingest pass runs first, so the ingested table the summaries follow
    exists before they start. ``current`` reads their results. Returns the query handles.
    """
    run_ingest(spark, landing, layout, max_files_per_trigger=max_files_per_trigger)
    sinks.use_rocksdb_state(spark)
    parsed = ing.parse_landed(landed_lines_source(spark, landing, max_files_per_trigger=max_files_per_trigger))
    queries = [
        sinks.write_files(
            parsed, layout.table, layout.checkpoint("ingest"), available_now=False, processing_time=processing_time
        )
    ]
    for name, summary in LIVE_SUMMARIES.items():
        queries.append(
            sinks.write_changelog(
                ingested_events(spark, layout.table),
                layout.changelog(name),
                layout.checkpoint(name),
                summary=summary,
                available_now=False,
                processing_time=processing_time,
            )
        )
    return queries
