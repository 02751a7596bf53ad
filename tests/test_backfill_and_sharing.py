"""Rebuilt days and shared copies of the log: expected values by hand, stopped runs, and what must not leak."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logsift.operators.backfill import backfill_days
from logsift.operators.sharing import new_key, share_logs
from logsift.plans import ingest
from logsift.schema import LANDED_LINE_SCHEMA, LOG_SCHEMA
from logsift.session import work_dir
from logsift.sources.warehouse import Warehouse

FIRST, LAST = dt.date(2026, 3, 3), dt.date(2026, 3, 5)


def _row(day: int | None, service: str) -> tuple:
    at = None if day is None else dt.datetime(2026, 3, day, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    return (at, service, *[None] * 10)


@pytest.fixture()
def warehouse(spark):
    """A fact table of two folders; only the first holds rows of the days to rebuild."""
    house = Warehouse(spark, work_dir(spark, "test"))
    first, second = work_dir(spark, "test"), work_dir(spark, "test")
    rows = [_row(2, "old"), _row(2, "old"), _row(3, "old"), _row(3, "old"), _row(4, "old"), _row(None, "old")]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(first)
    spark.createDataFrame([_row(6, "old")], LOG_SCHEMA).write.parquet(second)
    house.adopt("request_log", first)
    house.write("more", {"request_log": spark.read.parquet(second)})
    house.switch("more", add=["request_log"])
    return house


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up landed lines for the test: two equal records, one apart, then other days, no day, and no record.
    texts = [
        '{"timestamp":"2026-03-03T00:00:00Z","service":"new","warn_detail":["a","b"]}',
        '{"warn_detail":["a", "b"],"service":"new","timestamp":"2026-03-03T03:00:00+03:00"}',
        '{"timestamp":"2026-03-03T00:00:00Z","service":"New","warn_detail":["a","b"]}',
        '{"timestamp":"2026-03-05T23:59:59.999999Z","service":"new"}',
        '{"timestamp":"2026-03-06T00:00:00Z","service":"new"}',
        '{"timestamp":"bad","service":"new"}',
        "{broken",
        "",
    ]
    at = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)
    rows = [("file", i, at, text) for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows + rows[:1], LANDED_LINE_SCHEMA)


EXPECTED = [(FIRST, 3, 2, 2), (dt.date(2026, 3, 4), 0, 1, 1), (LAST, 1, 0, 1)]


def _services(house) -> list[tuple[int, str]]:
    rows = house.read("request_log").select(F.dayofmonth("timestamp"), "service").collect()
    return sorted((day or 0, service) for day, service in rows)


REBUILT = [(0, "old"), (2, "old"), (2, "old"), (3, "New"), (3, "new"), (4, "old"), (5, "new"), (6, "old")]


def test_only_days_with_lines_are_rebuilt(warehouse, lines):
    old = warehouse.parts("request_log")
    assert sorted(map(tuple, backfill_days(warehouse, lines, FIRST, LAST, "1").collect())) == EXPECTED
    assert _services(warehouse) == REBUILT
    assert old[1] in warehouse.parts("request_log") and old[0] not in warehouse.parts("request_log")
    assert {r.service: r.total_requests for r in warehouse.read("service_errors").collect()} == {"old": 5, "new": 2, "New": 1}
    again = backfill_days(warehouse, lines, FIRST, LAST, "2").collect()
    assert all(row.rows_before == row.rows_after for row in again) and _services(warehouse) == REBUILT


def test_a_stopped_backfill_shows_nothing_and_is_completed(spark, warehouse, lines, monkeypatch):
    before = _services(warehouse)
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "switch", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            backfill_days(warehouse, lines, FIRST, LAST, "1")
    reopened = Warehouse(spark, warehouse._folder)
    assert _services(reopened) == before and not reopened.parts("service_errors")
    for _ in range(2):
        assert sorted(map(tuple, backfill_days(reopened, lines, FIRST, LAST, "1").collect())) == EXPECTED
        assert _services(reopened) == REBUILT


def test_days_without_any_lines_stay(warehouse, lines):
    found = backfill_days(warehouse, lines.limit(0), FIRST, LAST, "1").collect()
    assert sorted((r.lines, r.rows_before, r.rows_after) for r in found) == [(0, 0, 0), (0, 1, 1), (0, 2, 2)]
    assert len(_services(warehouse)) == 7


def _place(row) -> tuple:
    return (row.timestamp and row.timestamp.date(), row.region, row.service, row.endpoint)


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_shared_rows_are_those_of_large_groups(spark, request, table):
    base = request.getfixturevalue(table)
    key = work_dir(spark, "test")
    new_key(spark, key)
    shared = ingest.share_anonymized_logs(spark, base, key)
    logs = spark.read.parquet(f"{base}/request_log.parquet").collect()
    users = defaultdict(set)
    for row in logs:
        users[_place(row)].add(row.user_id)
    kept = [row for row in logs if len(users[_place(row)] - {None}) >= 5]
    rows = shared.collect()
    plain = lambda row: repr((row.level, row.status_code, row.response_time))
    assert sorted((repr(tuple(r[:4])), plain(r)) for r in rows) == sorted((repr(_place(r)), plain(r)) for r in kept)
    per_user = lambda values: sorted(values.count(v) for v in set(values))
    tokens, ids = [r.user_token for r in rows], [r.user_id for r in kept]
    assert per_user(tokens) == per_user(ids) and tokens.count(None) == ids.count(None)
    assert shared.columns == ["day", "region", "service", "endpoint", "level", "status_code", "response_time", "user_token"]


def test_tokens_depend_on_the_key_alone_and_the_key_stays_hidden(spark):
    at = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    rows = [(at, "s", "/x", "INFO", user, *[None] * 7) for user in (1, 2, 3, 4, 5, 5, None)]
    rows += [(at, "s", "/y", "INFO", user, *[None] * 7) for user in (1, 2, 3, 4, 4, None)]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    keys = [work_dir(spark, "test") for _ in range(2)]
    for key in keys:
        new_key(spark, key)
    tokens = []
    for key in (keys[0], keys[0], keys[1]):
        dst = work_dir(spark, "test")
        share_logs(logs, key, dst)
        copy = spark.read.parquet(dst)
        assert copy.count() == 7 and {r.endpoint for r in copy.collect()} == {"/x"}
        assert tuple(spark.read.parquet(f"{dst}-counts").first()) == (7, 6)
        tokens.append({r.user_token for r in copy.collect()} - {None})
    assert len(tokens[0]) == 5 and tokens[0] == tokens[1] and not tokens[0] & tokens[2]


def test_a_log_read_in_one_piece_is_sorted_in_many(spark, sf0001):
    logs = spark.read.parquet(f"{sf0001}/request_log.parquet").coalesce(1)
    key, dst = work_dir(spark, "test_key"), work_dir(spark, "test_shared")
    new_key(spark, key)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        share_logs(logs, key, dst, k=1)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert spark.read.parquet(dst).select(F.input_file_name()).distinct().count() > 1
