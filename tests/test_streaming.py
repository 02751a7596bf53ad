"""Streaming jobs on small landing folders built here: restarts, late lines, repeats, merges."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from logsift.session import work_dir
from logsift.streaming import jobs
from logsift.streaming.sessions import sessions_batch

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def line(ts: dt.datetime | None, user: int | None, service: str = "billing-service", level: str = "INFO") -> str:
    # Made-up log records for the test.
    rec = {"service": service, "endpoint": "/v1/pay", "level": level, "response_time": 100, "status_code": 200}
    if ts is not None:
        rec["timestamp"] = ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    if user is not None:
        rec["user_id"] = user
    return json.dumps(rec)


def land(spark, folder: str, name: str, landed_at: dt.datetime, lines: list[str], repeat: bool = False) -> None:
    rows = [(name, i + 1, landed_at, text) for i, text in enumerate(lines)]
    if repeat:
        rows = rows + rows
    df = spark.createDataFrame(rows, "file_name string, line_no long, landed_at timestamp, line string")
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_ingest_resumes_without_loss_or_repeats(spark):
    run = work_dir(spark, "test_stream_ingest")
    landing, layout = f"{run}/landing", jobs.StreamLayout(f"{run}/out")
    land(spark, landing, "a.jsonl", T0, [line(T0, 1), "", line(T0, 2), "{broken"], repeat=True)
    first = jobs.ingested_table(spark, f"{landing}/*", layout)
    assert first.count() == 3
    land(spark, landing, "a.retry.jsonl", T0 + dt.timedelta(hours=2), [line(T0, 1)])
    land(spark, landing, "b.jsonl", T0 + dt.timedelta(hours=3), ["   ", line(T0 + dt.timedelta(hours=3), 3)])
    second = jobs.ingested_table(spark, f"{landing}/*", layout)
    assert second.count() == 5
    keys = [(r.file_name, r.line_no) for r in second.select("file_name", "line_no").collect()]
    assert len(keys) == len(set(keys))
    # A run with nothing new changes nothing.
    assert jobs.ingested_table(spark, f"{landing}/*", layout).count() == 5


def test_a_batch_checkpoints_only_its_changes(spark):
    run = work_dir(spark, "test_stream_changes")
    landing, layout = f"{run}/landing", jobs.StreamLayout(f"{run}/out")
    for i in range(2):
        land(spark, landing, f"{i}.jsonl", T0, [line(T0, 1), line(T0, 2)], repeat=True)
        assert jobs.ingested_table(spark, f"{landing}/*", layout).count() == 2 * (i + 1)
    state = Path(layout.checkpoint("ingest")) / "state" / "0" / "0"
    assert {"1.changelog", "2.changelog"} <= {f.name for f in state.iterdir()}


def test_older_files_may_arrive_after_newer_ones(spark):
    run = work_dir(spark, "test_stream_order")
    landing, layout = f"{run}/landing", jobs.StreamLayout(f"{run}/out")
    land(spark, landing, "new.jsonl", T0, [line(T0, 1)])
    assert jobs.ingested_table(spark, f"{landing}/*", layout).count() == 1
    for hours in (2, 50):
        before = T0 - dt.timedelta(hours=hours)
        land(spark, landing, f"old{hours}.jsonl", before, [line(before, 2), line(before, 3)])
        rows = jobs.ingested_table(spark, f"{landing}/*", layout)
    assert rows.count() == 5
    late = {r.file_name: r.lines for r in jobs.late_lines(spark, f"{landing}/*", layout).collect()}
    assert late == {"new.jsonl": 1, "old2.jsonl": 2, "old50.jsonl": 2}


def test_windows_count_late_lines_across_runs(spark):
    run = work_dir(spark, "test_stream_windows")
    landing, layout = f"{run}/landing", jobs.StreamLayout(f"{run}/out")
    land(spark, landing, "a.jsonl", T0, [line(T0, 1, level="ERROR"), line(T0 + dt.timedelta(minutes=1), 2)])
    jobs.service_error_windows(spark, f"{landing}/*", layout)
    later = T0 + dt.timedelta(hours=30)
    land(spark, landing, "b.jsonl", later, [line(later, 3)])
    # Lands 40 hours after its request, behind a newer file: still counted.
    land(spark, landing, "c.jsonl", T0 + dt.timedelta(hours=40), [line(T0 + dt.timedelta(minutes=2), 4, level="ERROR")])
    out = {(r.window_start, r.service): (r.request_count, r.error_count)
           for r in jobs.service_error_windows(spark, f"{landing}/*", layout).collect()}
    assert out[(T0, "billing-service")] == (3, 2)
    assert out[(dt.datetime(2026, 3, 2, 16, 0), "billing-service")] == (1, 0)


def test_a_future_timestamp_hides_no_other_request(spark):
    run = work_dir(spark, "test_stream_future")
    landing, layout = f"{run}/landing", jobs.StreamLayout(f"{run}/out")
    times = [T0, dt.datetime(2099, 1, 1), T0 + dt.timedelta(hours=1), T0 - dt.timedelta(hours=47)]
    for i, at in enumerate(times):
        land(spark, landing, f"{i}.jsonl", T0 + dt.timedelta(hours=i), [line(at, i)])
        found = jobs.service_error_windows(spark, f"{landing}/*", layout)
    assert sorted(r.window_start for r in found.collect()) == sorted(times)
    assert jobs.user_sessions(spark, f"{landing}/*", layout).count() == 4
    assert jobs.top_users_per_hour(spark, f"{landing}/*", layout).count() == 4
    latencies = jobs.endpoint_latency_windows(spark, f"{landing}/*", layout).collect()
    assert len(latencies) == 8 and {(r.request_count, r.avg_response_time) for r in latencies} == {(1, 100.0)}


def test_sessions_merge_when_a_late_line_bridges_them(spark):
    run = work_dir(spark, "test_stream_sessions")
    landing, layout = f"{run}/landing", jobs.StreamLayout(f"{run}/out")
    m = dt.timedelta(minutes=1)
    land(spark, landing, "a.jsonl", T0 + 60 * m, [line(T0, 7), line(T0 + 40 * m, 7), line(T0 + 40 * m, 7), line(T0 + 70 * m, 8)])
    first = {(r.user_id, r.session_start): r.request_count for r in jobs.user_sessions(spark, f"{landing}/*", layout).collect()}
    assert first == {(7, T0): 1, (7, T0 + 40 * m): 2, (8, T0 + 70 * m): 1}
    # A late request at +20 min bridges both sessions of user 7 (gaps of 20 minutes);
    # user 8's next request comes exactly 30 minutes later, which starts a new session.
    land(spark, landing, "b.jsonl", T0 + 600 * m, [line(T0 + 20 * m, 7), line(T0 + 100 * m, 8)])
    second = jobs.user_sessions(spark, f"{landing}/*", layout)
    got = {(r.user_id, r.session_start): (r.session_end, r.request_count) for r in second.collect()}
    assert got == {
        (7, T0): (T0 + 70 * m, 4),
        (8, T0 + 70 * m): (T0 + 100 * m, 1),
        (8, T0 + 100 * m): (T0 + 130 * m, 1),
    }


def test_gap_of_exactly_thirty_minutes_splits(spark):
    # Made-up requests for the test.
    m, us = dt.timedelta(minutes=1), dt.timedelta(microseconds=1)
    events = spark.createDataFrame(
        [(1, T0), (1, T0 + 30 * m), (2, T0 + 10 * m), (2, T0 + 40 * m - us), (3, T0 + 29 * m), (3, T0 + 31 * m)],
        "user_id long, timestamp timestamp",
    )
    got = sorted((r.user_id, r.session_start, r.request_count) for r in sessions_batch(events).collect())
    assert got == [(1, T0, 1), (1, T0 + 30 * m, 1), (2, T0 + 10 * m, 2), (3, T0 + 29 * m, 2)]


def test_sessions_batch_matches_merge_rule(spark):
    # Made-up requests for the test.
    m = dt.timedelta(minutes=1)
    events = spark.createDataFrame(
        [(1, T0), (1, T0 + 30 * m), (1, T0 + 59 * m), (1, T0 + 59 * m), (2, None), (None, T0)],
        "user_id long, timestamp timestamp",
    )
    got = sorted((r.user_id, r.session_start, r.request_count) for r in sessions_batch(events).collect())
    assert got == [(1, T0, 1), (1, T0 + 30 * m, 3)]


def test_distinct_lines_keep_earliest_copy(spark):
    run = work_dir(spark, "test_stream_distinct")
    landing, layout = f"{run}/landing", jobs.StreamLayout(f"{run}/out")
    land(spark, landing, "b.jsonl", T0, [line(T0, 1), "", line(T0, 2)])
    jobs.distinct_lines(spark, f"{landing}/*", layout)
    land(spark, landing, "a.jsonl", T0, [line(T0, 2)])
    land(spark, landing, "c.jsonl", T0 + dt.timedelta(hours=1), [line(T0, 1)])
    out = {r.line: (r.file_name, r.line_no) for r in jobs.distinct_lines(spark, f"{landing}/*", layout).collect()}
    assert out == {line(T0, 1): ("b.jsonl", 1), line(T0, 2): ("a.jsonl", 1)}


def test_sessions_match_brute_force_on_the_log(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/request_log.parquet")
    events = logs.where("user_id IS NOT NULL AND timestamp IS NOT NULL").select("user_id", "timestamp").collect()
    gap = dt.timedelta(minutes=30)
    by_user: dict[int, list[dt.datetime]] = {}
    for r in events:
        by_user.setdefault(r.user_id, []).append(r.timestamp)
    expected = set()
    for user, times in by_user.items():
        times.sort()
        start, last, count = times[0], times[0], 1
        for t in times[1:]:
            if t - last >= gap:
                expected.add((user, start, last + gap, count))
                start, count = t, 0
            last, count = t, count + 1
        expected.add((user, start, last + gap, count))
    got = {(r.user_id, r.session_start, r.session_end, r.request_count) for r in sessions_batch(logs).collect()}
    assert got == expected


def test_compacted_changelog_reads_the_same(spark):
    from logsift.streaming import sinks
    from logsift.streaming import windows as win

    run = work_dir(spark, "test_stream_compact")
    landing, layout = f"{run}/landing", jobs.StreamLayout(f"{run}/out")
    land(spark, landing, "a.jsonl", T0, [line(T0, 1, level="ERROR"), line(T0, 2)])
    jobs.service_error_windows(spark, f"{landing}/*", layout)
    sink = layout.changelog("service_windows")
    first = f"{run}/compacted-1"
    sinks.compact_summary(spark, sink, win.SERVICE_WINDOWS, first)
    land(spark, landing, "b.jsonl", T0 + dt.timedelta(minutes=5), [line(T0 + dt.timedelta(minutes=1), 3)])
    land(spark, landing, "c.jsonl", T0 + dt.timedelta(minutes=9), [line(T0 + dt.timedelta(minutes=6), 4)])
    full = jobs.service_error_windows(spark, f"{landing}/*", layout)
    via_base = sinks.read_summary(spark, sink, win.SERVICE_WINDOWS, compacted=first).select(*full.columns)
    assert sorted(full.collect()) == sorted(via_base.collect())
    second = f"{run}/compacted-2"
    sinks.compact_summary(spark, sink, win.SERVICE_WINDOWS, second, previous=first)
    again = sinks.read_summary(spark, sink, win.SERVICE_WINDOWS, compacted=second).select(*full.columns)
    assert sorted(full.collect()) == sorted(again.collect())
    assert {(r.window_start, r.request_count) for r in full.collect()} == {
        (T0, 3), (T0 + dt.timedelta(minutes=5), 1)
    }


def test_live_queries_start_and_stop(spark):
    run = work_dir(spark, "test_stream_live")
    landing, layout = f"{run}/landing", jobs.StreamLayout(f"{run}/out")
    land(spark, landing, "a.jsonl", T0, [line(T0, 1, level="ERROR"), line(T0, 2)])
    queries = jobs.start_live(spark, f"{landing}/*", layout, processing_time="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    windows = jobs.current(spark, layout, "service_windows").collect()
    assert [(r.request_count, r.error_count) for r in windows] == [(2, 1)]
