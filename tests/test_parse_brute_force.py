"""The landed-line parser against a plain-Python reading of the same rules, line by line."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pytest

from logsift.plans import ingest, reports
from logsift.schema import LOG_FIELDS
from tests.conftest import assert_matches_sql, duck, scale_dir

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$")
TEXT = ["service", "endpoint", "level", "ip", "region", "error_code", "message"]


def instant(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or ".0")[1:].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        t -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return t


def whole(v, bits):
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


def expected_row(line: str):
    try:
        rec = json.loads(line)
    except ValueError:
        rec = None
    if not isinstance(rec, dict):
        return (False, None, {f: None for f in LOG_FIELDS})
    out = {f: (rec.get(f) if isinstance(rec.get(f), str) else None) for f in TEXT}
    out["timestamp"] = instant(rec.get("timestamp"))
    out["user_id"] = whole(rec.get("user_id"), 64)
    out["response_time"] = whole(rec.get("response_time"), 32)
    out["status_code"] = whole(rec.get("status_code"), 32)
    wd = rec.get("warn_detail")
    return (True, wd, out)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_parser_matches_python_reading(spark, scale):
    base = scale_dir(scale)
    got = {}
    for r in ingest.parse_log_lines(spark, base).collect():
        got.setdefault((r.file_name, r.line_no), []).append(r)
    lines = spark.read.parquet(f"{base}/log_lines.parquet").collect()
    nonblank = [x for x in lines if x.line.strip(" \t\r\n\f\v")]
    assert sum(len(v) for v in got.values()) == len(nonblank)
    for x in nonblank:
        well_formed, wd, fields = expected_row(x.line)
        for r in got[(x.file_name, x.line_no)]:
            assert r.well_formed == well_formed, x.line
            for f in LOG_FIELDS:
                if f == "warn_detail":
                    if wd is None:
                        assert r.warn_detail is None, x.line
                    elif isinstance(wd, str):
                        assert r.warn_detail == wd, x.line
                    else:
                        assert json.loads(r.warn_detail) == wd, x.line
                else:
                    assert r[f] == fields[f], (f, x.line)


def test_typed_warn_detail_matches_python(spark):
    base = scale_dir("odd")
    for r in ingest.parse_log_lines_typed(spark, base).collect():
        if r.warn_detail is not None:
            assert all(isinstance(p, str) for p in r.warn_detail)


def test_warn_phrases_match_python(spark):
    base = scale_dir("odd")
    rows = spark.read.parquet(f"{base}/request_log.parquet").where("level = 'WARN'").select("warn_detail").collect()
    occurrences, containing = Counter(), Counter()
    for r in rows:
        try:
            arr = json.loads(r.warn_detail) if r.warn_detail is not None else None
        except ValueError:
            arr = None
        if isinstance(arr, list) and all(isinstance(p, str) for p in arr):
            occurrences.update(arr)
            containing.update(set(arr))
    got = {r.phrase: (r.occurrences, r.rows) for r in reports.warn_phrase_counts(spark, base).collect()}
    assert got == {p: (occurrences[p], containing[p]) for p in occurrences}


def test_logs_with_hour_matches_sql(spark):
    from logsift.operators.reports import LOGS_WITH_HOUR_SQL

    base = scale_dir("odd")
    assert_matches_sql(reports.logs_with_hour(spark, base), duck(base), LOGS_WITH_HOUR_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_field_types_match_a_plain_parser(spark, scale):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
    expected: dict[tuple[str, str], tuple[set, set]] = {}
    for r in spark.read.parquet(f"{scale_dir(scale)}/log_lines.parquet").collect():
        try:
            record = json.loads(r.line)
        except (TypeError, ValueError):
            continue
        for key, value in record.items() if isinstance(record, dict) else ():
            lines, files = expected.setdefault((key, names[type(value)]), (set(), set()))
            lines.add((r.file_name, r.line_no))
            files.add(r.file_name)
    got = {(r.field, r.json_type): (r.lines, r.files) for r in ingest.landed_field_drift(spark, scale_dir(scale)).collect()}
    assert got == {key: (len(lines), len(files)) for key, (lines, files) in expected.items()}
