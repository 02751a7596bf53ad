"""Parsing, format round trips, landing, quality checks and merging."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logsift.functions.columns import is_ipv4, last_octet
from logsift.operators import quality
from logsift.plans import ingest
from logsift.schema import LOG_FIELDS
from logsift.session import work_dir
from logsift.sources import formats, landing
from logsift.sources.json_lines import parse_lines, parse_warn_detail
from logsift.sources.tables import storage_options
from tests.conftest import assert_matches_sql, duck, rows_of_spark, scale_dir

# Made-up landed lines covering the dirty cases the parser must handle.
GOLDEN_LINES = [
    ("f1", 1, '{"timestamp":"2026-03-04T10:00:00.123456Z","service":"billing-service","endpoint":"/v1/pay",'
              '"level":"ERROR","user_id":42,"ip":"10.40.0.100","region":"eu-west","response_time":250,'
              '"status_code":502,"error_code":"CARD_DECLINED","message":"Request failed: CARD_DECLINED"}'),
    ("f1", 2, ""),
    ("f1", 3, "   \r"),
    ("f1", 4, '{"timestamp":"2026-03-04T10:00:00Z","user_id":"x","level":"warn",'
              '"warn_detail":["retry scheduled","\\u00e7ok yava\\u015f"],"trace_id":"abc"}\r'),
    ("f1", 5, '{"timestamp":"2026-03-04T13:00:00+03:00","response_time":3000000000,"warn_detail":"solo"}'),
    ("f1", 6, '{"timestamp":"bad","ip":null,"status_code":"200"}'),
    ("f1", 7, '{"timestamp":"1772600000","service":" basket-service"}'),
    ("f1", 8, '{"timestamp":"2026-03-04 10:00:00","warn_detail":[]}'),
    ("f1", 9, '{"timestamp":"2026-03-04T10:00'),
    ("f1", 10, '[1, 2, 3]'),
    ("f2", 1, '{"timestamp":"2026-03-04T10:00:00.5","region":"EU-West","warn_detail":["çok yavaş"]}'),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN_LINES, "file_name string, line_no long, line string")


def test_parse_rules(spark, golden):
    parsed = parse_lines(golden, keep=["file_name", "line_no"], well_formed=True)
    rows = {(r.file_name, r.line_no): r for r in parsed.collect()}
    assert set(rows) == {("f1", n) for n in (1, 4, 5, 6, 7, 8, 9, 10)} | {("f2", 1)}
    r = rows[("f1", 1)]
    assert r.timestamp == dt.datetime(2026, 3, 4, 10, 0, 0, 123456)
    assert (r.user_id, r.response_time, r.status_code, r.error_code) == (42, 250, 502, "CARD_DECLINED")
    r = rows[("f1", 4)]
    assert r.user_id is None and r.level == "warn" and r.well_formed
    r = rows[("f1", 5)]
    assert r.timestamp == dt.datetime(2026, 3, 4, 10, 0, 0)
    assert r.response_time is None and r.warn_detail == "solo"
    r = rows[("f1", 6)]
    assert r.timestamp is None and r.ip is None and r.status_code is None and r.well_formed
    r = rows[("f1", 7)]
    assert r.timestamp is None and r.service == " basket-service"
    assert rows[("f1", 8)].timestamp == dt.datetime(2026, 3, 4, 10, 0, 0)
    for key in [("f1", 9), ("f1", 10)]:
        r = rows[key]
        assert not r.well_formed
        assert all(r[f] is None for f in LOG_FIELDS)
    assert rows[("f2", 1)].timestamp == dt.datetime(2026, 3, 4, 10, 0, 0, 500000)


def test_typed_warn_detail_decodes_escapes(spark, golden):
    parsed = parse_lines(golden, keep=["file_name", "line_no"]).withColumn(
        "phrases", parse_warn_detail("warn_detail")
    )
    got = {(r.file_name, r.line_no): r.phrases for r in parsed.collect()}
    assert got[("f1", 4)] == ["retry scheduled", "çok yavaş"]
    assert got[("f2", 1)] == ["çok yavaş"]
    assert got[("f1", 8)] == []
    assert got[("f1", 5)] is None
    assert got[("f1", 1)] is None


def test_convert_counts_every_non_blank_line(spark, golden):
    dst = work_dir(spark, "test_convert")
    written = landing.convert_landed_lines(golden, dst)
    assert written == 9
    assert spark.read.parquet(dst).count() == 9
    # A rerun overwrites: still one complete copy.
    landing.convert_landed_lines(golden, dst)
    assert spark.read.parquet(dst).count() == 9


def test_convert_logs_to_parquet_agrees_with_parse(spark):
    base = scale_dir("odd")
    converted = ingest.convert_logs_to_parquet(spark, base)
    parsed = ingest.parse_log_lines(spark, base).select(*LOG_FIELDS)
    assert converted.count() == parsed.count()
    assert converted.exceptAll(parsed).count() == 0


ROUND_TRIP_SQL = formats.FACT_TABLE_COPY_SQL
PARTITIONED_SQL = formats.DATED_FACT_TABLE_COPY_SQL


@pytest.mark.parametrize("job,sql", [
    (ingest.export_logs_json, ROUND_TRIP_SQL),
    (ingest.convert_logs_to_orc, ROUND_TRIP_SQL),
    (ingest.write_partitioned_logs, PARTITIONED_SQL),
    (ingest.dedupe_request_log, quality.DEDUPE_REQUEST_LOG_SQL),
    (ingest.validate_and_quarantine_logs, quality.VALIDATE_AND_QUARANTINE_LOGS_SQL),
    (ingest.land_raw_logs, landing.LAND_RAW_LOGS_SQL),
    (ingest.file_manifest, landing.FILE_MANIFEST_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_storage_jobs_match_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), duck(odd), sql)


def test_json_export_writes_ten_files(spark, sf0001):
    dst = work_dir(spark, "test_json_files")
    formats.write_logs_json(spark.read.parquet(f"{sf0001}/request_log.parquet"), dst, num_files=10)
    names = spark.read.format("binaryFile").load(dst).select("path").collect()
    assert len(names) == 10


def test_partition_of_one_date_holds_that_date(spark, sf0001):
    df = ingest.write_partitioned_logs(spark, sf0001)
    day = dt.date(2026, 3, 4)
    one = df.where(F.col("event_date") == F.lit(day))
    assert one.count() == df.where(F.to_date("timestamp") == F.lit(day)).count()
    assert one.count() > 0


def test_compare_formats_copies_agree(spark, sf0001):
    logs = spark.read.parquet(f"{sf0001}/request_log.parquet")
    result, copies = formats.compare_formats(spark, logs, work_dir(spark, "test_formats"))
    n = logs.count()
    assert [c.row_count for c in copies] == [n, n, n]
    assert len({c.checksum for c in copies}) == 1
    sizes = {c.format: c.size_bytes for c in copies}
    assert sizes["parquet"] < sizes["json"] and sizes["orc"] < sizes["json"]
    assert {r.format: r.saving_pct for r in result.collect()}["json"] == 0.0


def test_merge_adds_only_new_records_and_is_idempotent(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/request_log.parquet")
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    table = work_dir(spark, "test_merge")
    formats.write_partitioned(logs, table)
    new = parse_lines(lines)
    expected_new = new.select(*LOG_FIELDS).subtract(logs.select(*LOG_FIELDS)).count()
    assert quality.merge_new_records(spark, table, new) == expected_new
    assert formats.read_partitioned(spark, table).count() == logs.count() + expected_new
    assert quality.merge_new_records(spark, table, new) == 0
    assert formats.read_partitioned(spark, table).count() == logs.count() + expected_new


def test_quarantine_split_and_reason_counts(spark, odd):
    dst = work_dir(spark, "test_quarantine")
    logs = spark.read.parquet(f"{odd}/request_log.parquet")
    quality.write_validated(quality.validate(logs), dst)
    clean = quality.clean_rows(spark, dst)
    bad = quality.quarantined_rows(spark, dst)
    assert clean.count() + bad.count() == logs.count()
    counts = {r.reason: r.rows for r in quality.reason_counts(bad).collect()}
    assert counts["bad_ip"] > 0 and counts["null_timestamp"] > 0
    assert set(counts) <= set(quality.RULES)
    assert rows_of_spark(clean.where(F.col("user_id").isNull())) == []


def test_json_files_convert_back_to_the_same_table(spark, odd):
    logs = spark.read.parquet(f"{odd}/request_log.parquet")
    files = work_dir(spark, "test_json_src")
    formats.write_logs_json(logs, files, num_files=3)
    dst = work_dir(spark, "test_json_dst")
    assert landing.convert_json_logs(spark, files, dst) == logs.count()
    back = spark.read.parquet(dst)
    assert back.exceptAll(logs).count() == 0 and logs.exceptAll(back).count() == 0


def test_landing_files_are_numbered_line_by_line(spark, tmp_path):
    # Made-up landed file content for the test: blank lines, a carriage return, no final newline.
    content = '{"level":"INFO"}\r\n\n{"level":"ERROR"}\n  \n{broken'
    folder = tmp_path / "landing" / "2026" / "03"
    folder.mkdir(parents=True)
    (folder / "app-1.jsonl").write_text(content, encoding="utf-8")
    (folder / "app-2.jsonl").write_text("{}\n", encoding="utf-8")
    (folder / "notes.txt").write_text("not a log\n", encoding="utf-8")
    lines = landing.read_landing_files(spark, str(tmp_path / "landing"))
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("app-1.jsonl", 1, '{"level":"INFO"}\r'),
        ("app-1.jsonl", 2, ""),
        ("app-1.jsonl", 3, '{"level":"ERROR"}'),
        ("app-1.jsonl", 4, "  "),
        ("app-1.jsonl", 5, "{broken"),
        ("app-2.jsonl", 1, "{}"),
    ]
    manifest = {r.file_name.rsplit("/", 1)[-1]: r for r in landing.file_manifest(lines).collect()}
    assert manifest["app-1.jsonl"].size_bytes == len(content.encode()) + 1
    assert (manifest["app-1.jsonl"].line_count, manifest["app-1.jsonl"].blank_lines) == (5, 2)


def test_warn_detail_must_be_an_array_of_strings(spark):
    # Made-up warn_detail texts for the test.
    texts = ['["a","b"]', '[1,"a"]', "[]", '"solo"', '["a\\"b"]', "[null]", '["x"] junk', None]
    df = spark.createDataFrame([(t,) for t in texts], "warn_detail string")
    got = [r.p for r in df.select(parse_warn_detail("warn_detail").alias("p")).collect()]
    assert got == [["a", "b"], None, [], None, ['a"b'], None, None, None]


def test_only_single_json_objects_are_records(spark):
    # Made-up landed lines for the test.
    lines = [
        '{"service":"x"} garbage',
        '{"service":"x"}{"service":"y"}',
        '{"service":"x"},{"service":"y"}',
        "{'service':'x'}",
        '{"service":"x"',
        '[{"service":"x"}]',
        '{"service":5,"level":true,"message":{"a":1},"region":"r","user_id":"u"}',
        ' {"service":"x","user_id":3} ',
    ]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no int, line string")
    got = {r.line_no: r for r in parse_lines(df, keep=["line_no"], well_formed=True).collect()}
    for i in range(6):
        assert not got[i].well_formed and all(v is None for v in got[i][2:]), lines[i]
    assert got[6].well_formed
    assert (got[6].service, got[6].level, got[6].message, got[6].region, got[6].user_id) == (None, None, None, "r", None)
    assert (got[7].service, got[7].user_id) == ("x", 3)


def test_phrases_come_from_json_arrays_alone(spark):
    # Made-up warning details for the test; the long ones once exhausted the stack.
    long_phrase, many = "a" * 100_000, ["b"] * 50_000
    values = ['["a","\\u00e9"]', '"[\\"a\\"]"', "[]", "[null]", '["a",1]', json.dumps([long_phrase]), json.dumps(many)]
    df = spark.createDataFrame([(i, f'{{"warn_detail":{v}}}') for i, v in enumerate(values)], "line_no int, line string")
    got = {r.line_no: r.warn_detail for r in parse_lines(df, keep=["line_no"], phrases=True).collect()}
    assert got == {0: ["a", "é"], 1: None, 2: [], 3: None, 4: None, 5: [long_phrase], 6: many}
    text = spark.createDataFrame([(values[5],), (values[6],)], "warn_detail string")
    assert [len(r.p) for r in text.select(parse_warn_detail("warn_detail").alias("p")).collect()] == [1, 50_000]


def test_addresses_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1\n",)], "ip string")
    got = df.select(last_octet("ip").alias("octet"), is_ipv4("ip").alias("valid")).collect()
    assert [tuple(r) for r in got] == [(1, True), (None, False)]


def test_storage_options_point_at_the_endpoint():
    options = storage_options("http://store:9000", ssl=True)
    assert options["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert options["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert options["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"


def test_large_landing_files_are_numbered_across_blocks(spark, tmp_path):
    # Made-up content: lines that say their own number, read in many small blocks.
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "app.jsonl").write_text("".join(f"{i}\n" for i in range(1, 20_001)), encoding="utf-8")
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "8k")
    try:
        rows = landing.read_landing_files(spark, str(folder)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 20_000 and all(r.line_no == int(r.line) for r in rows)


def test_json_export_is_compressed_and_not_sorted(spark, sf0001):
    dst = work_dir(spark, "test_json_gzip")
    logs = spark.read.parquet(f"{sf0001}/request_log.parquet")
    formats.write_logs_json(logs, dst, num_files=10)
    names = [row.path for row in spark.read.format("binaryFile").load(dst).select("path").collect()]
    assert len(names) == 10 and all(name.endswith(".json.gz") for name in names)
    back = formats.read_logs_json_copy(spark, dst)
    assert back.exceptAll(logs).count() == 0 and logs.exceptAll(back).count() == 0


def test_json_copy_takes_little_more_space_than_the_others(spark, sf0001):
    logs = spark.read.parquet(f"{sf0001}/request_log.parquet")
    _, copies = formats.compare_formats(spark, logs, work_dir(spark, "test_format_sizes"))
    sizes = {c.format: c.size_bytes for c in copies}
    assert sizes["json"] < 5 * sizes["parquet"]


def test_records_are_spread_before_they_are_counted(spark, odd, capsys):
    quality.dedupe(spark.read.parquet(f"{odd}/request_log.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_an_empty_log_has_an_empty_clean_table_and_quarantine(spark, odd):
    dst = work_dir(spark, "test_no_rows")
    quality.write_validated(quality.validate(spark.read.parquet(f"{odd}/request_log.parquet").limit(0)), dst)
    assert quality.clean_rows(spark, dst).count() == quality.quarantined_rows(spark, dst).count() == 0
