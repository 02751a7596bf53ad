"""Nightly runs and user erasure: expected values by hand, and runs that stop half-way."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsift.operators import intake
from logsift.operators.erasure import erase_users, line_names_user
from logsift.operators.intake import take_in_lines
from logsift.schema import LANDED_LINE_SCHEMA, LOG_FIELDS, LOG_SCHEMA
from logsift.session import work_dir
from logsift.sources.warehouse import Warehouse

DAY = dt.datetime(2026, 3, 4, 10, tzinfo=dt.timezone.utc)
# Made-up landed lines for the test.
OLD = '{"timestamp":"2026-03-04T10:00:00Z","service":"a","endpoint":"/x","level":"WARN","user_id":1,"warn_detail":["\\u00e9", "b"]}'
NEW = '{"timestamp":"2026-03-04T11:00:00Z","service":"a","endpoint":"/x","level":"ERROR","user_id":2}'
LINES = {
    "one": [OLD, NEW, "", " \r", "{broken", '{"service":"x"}],[{"service":"y"}', "{}"],
    "two": [NEW, '{"user_id":2,"service":"b"}', '{"service":"b","user_id":2,"trace_id":"t"}', "{}"],
}


@pytest.fixture()
def warehouse(spark):
    fact = (DAY, "a", "/x", "WARN", 1, None, None, None, None, None, None, '["é","b"]')
    house = Warehouse(spark, work_dir(spark, "test"))
    facts = work_dir(spark, "test")
    spark.createDataFrame([fact, fact], LOG_SCHEMA).write.parquet(facts)
    house.adopt("request_log", facts)
    cells = "table_name string, row_key string, family string, qualifier string, value string"
    old = [("top_users", "user_9_9", "user", "rank", "9"), ("region_traffic", "r", "traffic", "request_count", "5")]
    house.write("start", {"serving_cells": spark.createDataFrame(old, cells)})
    house.switch("start", replace=["serving_cells"])
    return house


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, i, DAY + dt.timedelta(hours=name == "two"), line) for name, texts in LINES.items() for i, line in enumerate(texts, 1)]
    return spark.createDataFrame(rows + rows[:3], LANDED_LINE_SCHEMA)


# file: lines, blank, broken, known, repeated, inserted
EXPECTED = {"one": (7, 2, 2, 1, 0, 2), "two": (4, 0, 0, 0, 3, 1)}


def _check(house, counts):
    assert {row[0]: row[1:] for row in map(tuple, counts.collect())} == EXPECTED
    facts = house.read("request_log")
    assert facts.count() == 5 and facts.where("level = 'ERROR'").count() == 1
    assert house.read("quarantine").count() == 2
    errors = {r.service: (r.total_requests, r.error_count) for r in house.read("service_errors").collect()}
    assert errors == {"a": (3, 1), "b": (1, 0), None: (1, 0)}
    cells = {(r.table_name, r.row_key, r.qualifier): r.value for r in house.read("serving_cells").collect()}
    assert ("top_users", "user_9_9", "rank") not in cells
    assert cells["region_traffic", "r", "request_count"] == "5" and cells["service_errors", "a", "error_count"] == "1"


def test_every_line_has_one_class_and_a_second_run_adds_nothing(warehouse, lines):
    _check(warehouse, take_in_lines(warehouse, lines, "1"))
    _check(warehouse, take_in_lines(warehouse, lines, "1"))
    again = take_in_lines(warehouse, lines, "2").collect()
    assert sum(r.inserted_lines for r in again) == 0 and sum(r.known_lines for r in again) == 7
    assert warehouse.read("request_log").count() == 5


@pytest.mark.parametrize("stop_at", ["standard_reports", "merge_cells", "switch"])
def test_a_stopped_run_is_completed_without_repeats(spark, warehouse, lines, monkeypatch, stop_at):
    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse if stop_at == "switch" else intake, stop_at, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            take_in_lines(warehouse, lines, "1")
    reopened = Warehouse(spark, warehouse._folder)
    assert reopened.read("request_log").count() == 2 and not reopened.parts("quarantine")
    _check(reopened, take_in_lines(reopened, lines, "1"))
    assert len(reopened.parts("request_log")) == 2


@pytest.mark.parametrize(
    ("line", "named"),
    [
        ('{"user_id":42,"a":1}', True),
        ('{"a":{"user_id" : "42"}}', True),
        ('{"a":1,"user_id":42', True),
        ('{"a":1,"user_id":"42', True),
        ('{"user_id":42}\r', True),
        ('{"user_id":421}', False),
        ('{"user_id":-42}', False),
        ('{"user_id":"42 x"}', False),
        ('{"my_user_id":42}', False),
        ('{"message":"{\\"user_id\\":42}"}', False),
        ('{"user_id":4', False),
        ("", False),
        (None, None),
    ],
)
def test_lines_that_name_a_user(spark, line, named):
    table = spark.createDataFrame([(line,)], "line string")
    assert table.select(line_names_user("line", [42, 7])).first()[0] is named


def test_erasure_from_all_stores(spark, sf0001, monkeypatch):
    house = Warehouse(spark, work_dir(spark, "test"))
    for table in ("request_log", "log_lines", "serving_cells"):
        house.adopt(table, f"{sf0001}/{table}.parquet")
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "switch", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erase_users(house, [7, 42], "gone")
    assert house.read("request_log").where("user_id = 7").count() > 0
    first = sorted(map(tuple, erase_users(house, [7, 42], "gone").collect()))
    assert sorted(map(tuple, erase_users(house, [7, 42], "gone").collect())) == first
    logs = spark.read.parquet(f"{sf0001}/request_log.parquet").select(*LOG_FIELDS)
    hits = logs.where(F.col("user_id").isin(7, 42)).count()
    assert ("request_log", logs.count(), hits, logs.count() - hits) in first
    assert house.read("log_lines").where(F.col("line").rlike('"user_id":(7|42)[,}]')).count() == 0
    assert all(row.rows_removed == 0 for row in erase_users(house, [7, 42], "again").collect())
    assert len(house.outdated()) == 3
