"""Templates, earlier successes, stored summaries, latency periods and lost lines, against values computed another way."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from logsift.operators import rollups
from logsift.operators.change_points import best_periods
from logsift.operators.journeys import LAST_SUCCESS_BEFORE_ERROR_SQL
from logsift.operators.templates import message_templates
from logsift.plans import ingest, reports, summaries
from logsift.session import work_dir
from logsift.sources.landing import LANDING_GAPS_SQL, landing_gaps
from logsift.sources.warehouse import Warehouse
from tests.conftest import assert_matches_sql, duck


def _check_templates(found, messages: list[str]) -> None:
    """The laws of templates, and that one assignment of messages to them gives the counts."""
    templates = {tuple(r.template.split(" ")) if r.template else (): r for r in found}
    assert len(templates) == len(found) and sum(r.requests for r in found) == len(messages)
    for words, row in templates.items():
        example = [w for w in re.split(r"[ \t\r\n]+", row.example) if w]
        assert row.example in messages and len(example) == len(words)
        assert all(t in ("<*>", w) for t, w in zip(words, example))
        assert not any(re.search("[0-9]", w) for w in words)
    for a, b in itertools.combinations(templates, 2):
        if len(a) == len(b):
            assert 2 * sum(x == y != "<*>" for x, y in zip(a, b)) <= len(a)


def test_message_templates_keep_their_laws(spark):
    dice = random.Random(1)
    words = ["disk", "net", "slow", "on", "at", "host7", "x1", "full", "é"]
    messages = [" ".join(dice.choices(words, k=dice.randint(1, 7))) for _ in range(1500)] + ["", " \n", "a\tb \n c", "a b d"]
    table = spark.createDataFrame([(m,) for m in messages] + [(None,)], "message string").repartition(6)
    _check_templates(message_templates(table).collect(), messages)


def test_message_templates_by_hand(spark):
    # Made-up messages for the test.
    messages = ["Request failed: A", "Request failed: B", "Request failed: B", "cache cold", "cache warm", "took 5 ms", "took 17 ms"]
    found = message_templates(spark.createDataFrame([(m,) for m in messages], "message string")).collect()
    assert {r.template: r.requests for r in found} == {"Request failed: <*>": 3, "cache cold": 1, "cache warm": 1, "took <*> ms": 2}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_last_success_and_gaps_match_sql(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_matches_sql(reports.last_success_before_error(spark, base), duck(base), LAST_SUCCESS_BEFORE_ERROR_SQL)
    assert_matches_sql(ingest.landing_gaps(spark, base), duck(base), LANDING_GAPS_SQL)


def test_gaps_across_blocks(spark):
    at = dt.datetime(2026, 3, 1)
    rows = [("f", n, 20, at) for n in (3, 4, 9, 10, 11, 16, 16)] + [("g", 1, 1, None), ("h", 2, 1, None)]
    table = spark.createDataFrame(rows, "file_name string, line_no long, file_lines long, timestamp timestamp")
    want = {("f", 1, 2), ("f", 5, 8), ("f", 12, 15), ("f", 17, 20), ("h", 1, 1)}
    for size in (1, 3, 4, 100):
        assert {(r.file_name, r.first_line, r.last_line) for r in landing_gaps(table, size).collect()} == want


def test_percentiles_from_summaries_have_near_ranks(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/request_log.parquet")
    house = Warehouse(spark, work_dir(spark, "test"))
    # Two runs, the second of them repeated: each row counts once.
    for run, part in (("1", "user_id % 2 = 0"), ("2", "user_id % 2 <> 0 OR user_id IS NULL"), ("2", "true")):
        rollups.add_latencies(house, logs.where(part), run)
    found = rollups.latency_of_spans(house, summaries.SPANS).collect()
    rows = logs.where("timestamp IS NOT NULL").selectExpr("endpoint", "response_time", "unix_micros(timestamp) AS at").collect()
    seen = 0
    for start, end in summaries.SPANS:
        groups = defaultdict(list)
        for r in rows:
            if start.timestamp() * 1e6 <= r["at"] < end.timestamp() * 1e6:
                groups[r.endpoint].append(r.response_time)
        for r in (r for r in found if r.span_end == end.replace(tzinfo=None)):
            seen += 1
            values = sorted(v for v in groups[r.endpoint] if v is not None)
            assert r.request_count == len(groups.pop(r.endpoint))
            assert not values or math.isclose(r.avg_response_time, sum(values) / len(values))
            for share, value in ((0.5, r.p50_response_time), (0.95, r.p95_response_time), (0.99, r.p99_response_time)):
                assert (value is None) == (not values)
                if values:
                    low, high = np.searchsorted(values, value) + 1, np.searchsorted(values, value, side="right")
                    away = max(low - share * len(values), share * len(values) - high, 0)
                    assert low <= high and away <= 0.01 * len(values) + 1
        assert not groups
    assert seen == len(found)


def test_returning_visitors_are_near_the_exact_numbers(spark, odd):
    days = defaultdict(set)
    rows = duck(odd).execute("""SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE), visitor_id FROM edge_requests
        WHERE visitor_id IS NOT NULL AND "timestamp" IS NOT NULL""").fetchall()
    for day, visitor in rows:
        days[day].add(visitor)
    found = {(r.first_day, r.later_day): r for r in summaries.returning_users(spark, odd).collect()}
    assert set(found) == set(itertools.combinations(sorted(days), 2))
    for (first, later), r in found.items():
        assert abs(r.first_day_visitors - len(days[first])) <= 0.05 * len(days[first])
        assert abs(r.returning_visitors - len(days[first] & days[later])) <= 0.05 * len(days[first] | days[later])


def test_periods_are_the_best_of_all():
    dice = np.random.default_rng(4)

    def total(starts, n, y):
        parts = zip(starts, [*starts[1:], len(y)])
        return sum((n[a:b] * (y[a:b] - np.average(y[a:b], weights=n[a:b])) ** 2).sum() for a, b in parts) + 2.0 * (len(starts) - 1)

    for _ in range(30):
        n, y = dice.integers(1, 9, 9).astype(float), dice.normal(size=9).round(1) + np.repeat(dice.integers(0, 3, 3), 3)
        every = ([0, *cut] for k in range(9) for cut in itertools.combinations(range(1, 9), k))
        assert math.isclose(total(best_periods(n, y, 2.0), n, y), min(total(s, n, y) for s in every), rel_tol=1e-9)


def test_periods_cover_each_endpoint(spark, odd):
    found = summaries.latency_change_points(spark, odd).collect()
    lines = duck(odd).execute("""SELECT endpoint, count(*) FROM (SELECT DISTINCT ON (file_name, line_no) * FROM edge_requests
        WHERE "timestamp" IS NOT NULL AND endpoint IS NOT NULL AND response_time >= 1) GROUP BY 1""").fetchall()
    counted = Counter()
    for r in found:
        counted[r.endpoint] += r.requests
    assert counted == dict(lines)
    assert Counter(r.endpoint for r in found if r.change_ratio is None) == {endpoint: 1 for endpoint, _ in lines}


def test_successes_are_spread_before_they_are_compared(spark, odd, capsys):
    reports.last_success_before_error(spark, odd).explain()
    assert "partial_min(endpoint" not in capsys.readouterr().out


def test_equal_messages_are_counted_before_they_are_sorted(spark, capsys):
    message_templates(spark.createDataFrame([("job 1 done",)], "message string")).explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan[plan.rindex("Exchange") :]
