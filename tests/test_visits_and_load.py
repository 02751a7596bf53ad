"""Paths through the site, requests in flight and changes in errors, against values computed another way."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from logsift.operators.concurrency import PEAK_CONCURRENCY_SQL, peak_concurrency
from logsift.operators.error_changes import EXPLAIN_ERROR_CHANGE_SQL, explain_error_change
from logsift.operators.paths import frequent_paths
from logsift.plans import reports
from logsift.schema import LOG_SCHEMA
from tests.conftest import assert_matches_sql, duck

DAY = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)


def _contained(visit: list[tuple[dt.datetime, str]], longest: int) -> set[tuple[str, ...]]:
    """All paths of a visit, each by trying every choice of its requests."""
    return {
        tuple(endpoint for _, endpoint in chosen)
        for n in range(2, longest + 1)
        for chosen in itertools.combinations(visit, n)
        if all(a[0] < b[0] for a, b in itertools.pairwise(chosen))
    }


def _expected_paths(rows, least_pct: float, longest: int) -> dict[tuple[str, ...], int]:
    by_visitor = defaultdict(set)
    for visitor, at, endpoint in rows:
        if None not in (visitor, at, endpoint):
            by_visitor[visitor].add((at, endpoint))
    visits = []
    for requests in by_visitor.values():
        last = None
        for at, endpoint in sorted(requests):
            if last is None or at - last >= dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append((at, endpoint))
            last = at
    counts = Counter(path for visit in visits for path in _contained(visit, longest))
    return {path: n for path, n in counts.items() if n >= 2 and n * 100 >= least_pct * len(visits)}, len(visits)


_EDGE = "visitor_id long, timestamp timestamp, endpoint string"


@pytest.mark.parametrize("seed", [1, 2])
def test_frequent_paths_equal_trying_all(spark, seed):
    rng = random.Random(seed)
    rows = [(None, DAY, "/a"), (1, None, "/a"), (1, DAY, None)]
    for visitor in range(40):
        at = DAY + dt.timedelta(minutes=rng.randrange(600))
        for _ in range(rng.randint(1, 7)):
            rows.append((visitor, at, rng.choice(["/a", "/b", "/c", "/A", ""])))
            at += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 45]))
    expected, total = _expected_paths(rows, 5.0, 7)
    found = frequent_paths(spark.createDataFrame(rows + rows[:9], _EDGE), 5.0).collect()
    assert {tuple(r.path): r.visits for r in found} == expected and len(found) == len(expected)
    assert all(r.share_pct == pytest.approx(r.visits / total * 100) for r in found)


def test_a_visit_without_end_counts_for_late_paths(spark):
    """One visitor asks for two pages for days; the second page first comes late."""
    crawl = [(0, DAY + dt.timedelta(minutes=10 * i), "/b" if i > 200 and i % 2 else "/a") for i in range(600)]
    people = [(v, DAY + dt.timedelta(minutes=i), e) for v in (1, 2) for i, e in enumerate(["/a", "/b", "/b", "/a"][v - 1 :])]
    found = {tuple(r.path): r.visits for r in frequent_paths(spark.createDataFrame(crawl + people, _EDGE)).collect()}
    assert found == {
        ("/a", "/b"): 2, ("/a", "/a"): 2, ("/b", "/b"): 3, ("/b", "/a"): 3, ("/b", "/b", "/a"): 3, ("/a", "/b", "/b"): 2,
        ("/a", "/b", "/a"): 2, ("/a", "/b", "/b", "/a"): 2,
    }


def test_no_visits_no_paths(spark):
    assert frequent_paths(spark.createDataFrame([], _EDGE)).count() == 0
    assert frequent_paths(spark.createDataFrame([(1, DAY, "/a"), (2, DAY, "/a")], _EDGE)).count() == 0


def test_shorter_paths_are_at_least_as_frequent(spark, odd):
    found = {tuple(r.path): r.visits for r in reports.frequent_paths(spark, odd).collect()}
    for path, visits in found.items():
        for i in range(len(path) if len(path) > 2 else 0):
            assert found[path[:i] + path[i + 1 :]] >= visits


def _log(rows) -> list[tuple]:
    names = LOG_SCHEMA.fieldNames()
    return [tuple(row.get(name) for name in names) for row in rows]


def test_requests_in_flight_by_hand(spark):
    def request(seconds: float, millis: int | None, service: str | None = "a"):
        return {"timestamp": DAY + dt.timedelta(seconds=seconds), "response_time": millis, "service": service}

    # The second request ends as the third starts; the last runs through two more hours.
    rows = [request(0, 2000), request(1, 1000), request(2, 500), request(2, 0), request(2, None), request(3599, 7_201_000, None)]
    found = {(r.service, r.hour_start): r for r in peak_concurrency(spark.createDataFrame(_log(rows), LOG_SCHEMA)).collect()}
    at = lambda seconds: (DAY + dt.timedelta(seconds=seconds)).astimezone().replace(tzinfo=None)
    assert set(found) == {("a", at(0)), (None, at(0)), (None, at(3600)), (None, at(7200))}
    assert tuple(found["a", at(0)])[2:] == (2, at(1), pytest.approx(3.5 / 3600))
    assert tuple(found[None, at(0)])[2:] == (1, at(3599), pytest.approx(1 / 3600))
    assert tuple(found[None, at(3600)])[2:] == tuple([1, at(3600), 1.0])
    assert tuple(found[None, at(7200)])[2:] == tuple([1, at(7200), 1.0])


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_requests_in_flight_match_sql(spark, request, table):
    base = request.getfixturevalue(table)
    assert_matches_sql(reports.peak_concurrency(spark, base), duck(base), PEAK_CONCURRENCY_SQL)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_error_changes_match_sql(spark, request, table):
    base = request.getfixturevalue(table)
    assert_matches_sql(reports.explain_error_change(spark, base), duck(base), EXPLAIN_ERROR_CHANGE_SQL)


def test_error_changes_by_hand(spark):
    def request(hours: int, level: str, service: str | None):
        return {"timestamp": DAY + dt.timedelta(hours=hours), "level": level, "service": service, "region": "r"}

    rows = [request(0, "ERROR", None), request(23, "INFO", None), request(24, "error", None), request(47, "ERROR", "a"), request(48, "ERROR", "a")]
    logs = spark.createDataFrame(_log(rows), LOG_SCHEMA)
    found = {(r.grouped_by, r.service): tuple(r)[4:] for r in explain_error_change(logs).collect()}
    assert len(found) == 12
    assert found["", None] == (2, 2, 1, 1, 1.0)
    assert found["service", None] == (2, 1, 1, 0, 0.5)
    assert found["service,endpoint,region", "a"] == (0, 1, 0, 1, None)
    assert explain_error_change(logs, dt.date(2020, 1, 1), dt.date(2020, 1, 2)).count() == 0


def test_moments_are_spread_before_they_are_added_up(spark, odd, capsys):
    peak_concurrency(spark.read.parquet(f"{odd}/request_log.parquet")).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]
