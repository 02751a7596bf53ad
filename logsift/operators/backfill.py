"""Rebuilding days of the fact table from the landed lines."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import count_rows, utc_date
from logsift.operators.intake import on_days, record_key
from logsift.operators.serving import standard_reports
from logsift.schema import LOG_FIELDS, LOG_SCHEMA
from logsift.sources.json_lines import parse_lines
from logsift.sources.landing import distinct_lines
from logsift.sources.warehouse import Warehouse


def backfill_days(warehouse: Warehouse, lines: DataFrame, first_day: dt.date, last_day: dt.date, run: str) -> DataFrame:
    """Replace days of ``request_log`` by their landed lines and refresh the five report tables.

    Both days are UTC and included. Equal records of a day become one row. A day without
    lines keeps its rows, and so does everything outside the range. Only those folders of
    the table are written anew that hold rows of a rebuilt day. The new table and reports
    become current together at the end; if the run stops before, the same call finishes
    it. Returns, per day: its lines, and its rows before and after.
    """
    spark = warehouse.spark
    days = [first_day + dt.timedelta(i) for i in range((last_day - first_day).days + 1)]
    day = utc_date("timestamp").alias("day")

    def facts(paths: list[str]) -> DataFrame:
        return spark.read.schema(LOG_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LOG_SCHEMA)

    records = (
        parse_lines(distinct_lines(lines))
        .where(on_days(days))
        .groupBy(record_key().alias("key"))
        .agg(F.min(F.struct(*LOG_FIELDS)).alias("record"), count_rows().alias("lines"))
        .select("record.*", "lines")
    )
    landed = spark.read.parquet(warehouse.write(run, {"backfill_records": records})["backfill_records"])
    found = landed.groupBy(day).agg(F.sum("lines").alias("lines"), count_rows().alias("rows"))
    rebuilt = {row.day: row for row in found.collect()}

    parts = warehouse.parts("request_log", run)
    with ThreadPoolExecutor(8) as pool:
        untouched = list(pool.map(lambda part: facts([part]).where(on_days(list(rebuilt))).isEmpty(), parts))
    kept = [part for part, same in zip(parts, untouched) if same]
    others = facts([part for part in parts if part not in kept]).where(~F.coalesce(on_days(list(rebuilt)), F.lit(False)))
    by_time = landed.select(*LOG_FIELDS).repartitionByRange("timestamp", F.xxhash64(*LOG_FIELDS)).sortWithinPartitions("timestamp")
    new = warehouse.write(run, {"request_log": others.unionByName(by_time)})["request_log"]

    before = {row.day: row.rows for row in facts(parts).where(on_days(days)).groupBy(day).agg(count_rows().alias("rows")).collect()}
    counts = [
        (d, rebuilt[d].lines, before.get(d, 0), rebuilt[d].rows) if d in rebuilt else (d, 0, before.get(d, 0), before.get(d, 0))
        for d in days
    ]
    summary = spark.createDataFrame(counts, "day date, lines long, rows_before long, rows_after long")
    reports = standard_reports(facts([new, *kept]))
    written = warehouse.write(run, {"backfill_counts": summary, **reports})
    warehouse.switch(run, replace=["request_log", *reports], keep={"request_log": kept})
    return spark.read.parquet(written["backfill_counts"])
