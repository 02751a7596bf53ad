"""Taking in landed lines: every line gets one of five classes, and new records join the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import count_rows, utc_date
from logsift.operators.serving import merge_cells, report_cells, standard_reports
from logsift.schema import LOG_FIELDS, LOG_SCHEMA
from logsift.sources.json_lines import is_blank, parse_lines
from logsift.sources.landing import LINE_KEY, distinct_lines
from logsift.sources.tables import stored
from logsift.sources.warehouse import Warehouse

#: Blank, not a JSON object, already in the fact table, equal to an earlier line, and new.
LINE_CLASSES = ("blank", "broken", "known", "repeated", "inserted")


def record_key() -> Column:
    """A 128-bit digest of the twelve log fields, warning details by their JSON value.

    Records with equal digests count as equal; nulls equal each other.
    """
    value = F.coalesce(F.to_json(F.try_parse_json("warn_detail")), F.col("warn_detail"))
    changed = {"timestamp": F.unix_micros("timestamp"), "warn_detail": value}
    return F.md5(F.to_json(F.struct(*(changed.get(name, F.col(name)).alias(name) for name in LOG_FIELDS))))


def on_days(days: list[dt.date | None]) -> Column:
    """True for timestamps on these UTC days, as time ranges that reach the scan; a null day stands for null timestamps."""
    found = F.col("timestamp").isNull() if None in days else F.lit(False)
    known = sorted(day for day in days if day is not None)
    starts = [day for day in known if day - dt.timedelta(1) not in known]
    ends = [day for day in known if day + dt.timedelta(1) not in known]
    for first, last in zip(starts, ends):
        low, high = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (first, last))
        found |= (F.col("timestamp") >= F.lit(low)) & (F.col("timestamp") < F.lit(high) + F.expr("INTERVAL 24 HOURS"))
    return found


def classify_lines(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Each distinct landed line with its class and its parsed fields.

    A record is ``known`` if the fact table holds its equal, else ``repeated`` unless it
    is the first of its equals to land (then by file name and line number). The text is
    kept for broken lines only. Of the fact table, only the days that the lines carry are
    read, and only digests of its rows are shuffled.
    """
    parsed = parse_lines(distinct_lines(lines), keep=[*LINE_KEY, "landed_at", "line"], well_formed=True, blank=True)
    parsed = stored(parsed.withColumn("key", F.when(F.col("well_formed"), record_key())), "intake")
    records, others = parsed.where("well_formed"), parsed.where(~F.col("well_formed"))
    days = [row.day for row in records.select(utc_date("timestamp").alias("day")).distinct().collect()]
    known = facts.where(on_days(days)).select(record_key().alias("key")).distinct().withColumn("known", F.lit(True))
    place = F.struct("landed_at", *LINE_KEY)
    firsts = records.groupBy("key").agg(F.min(place).alias("first")).join(known, "key", "left")
    kind = F.when(F.col("known"), "known").when(F.col("first") == place, "inserted").otherwise("repeated")
    columns = [*LINE_KEY, "landed_at"]
    other_kind = F.when(is_blank("line"), "blank").otherwise("broken")
    return (
        records.join(firsts, "key")
        .select(*columns, kind.alias("class"), F.lit(None).cast("string").alias("line"), *LOG_FIELDS)
        .unionByName(others.select(*columns, other_kind.alias("class"), "line", *LOG_FIELDS))
    )


def take_in_lines(warehouse: Warehouse, lines: DataFrame, run: str) -> DataFrame:
    """One nightly run: sort out landed lines, extend the fact table, refresh and publish the reports.

    The warehouse must hold ``request_log`` and ``serving_cells`` (current cells). The run
    adds broken lines to ``quarantine`` and new records to ``request_log``, replaces the
    five report tables and merges their cells into ``serving_cells``; all become current
    together at its end. If it stops before, the same call finishes it. Returns, per
    landed file, its lines and how many of them fell into each class.
    """
    spark = warehouse.spark

    def facts(*more: str) -> DataFrame:
        return spark.read.schema(LOG_SCHEMA).parquet(*warehouse.parts("request_log", run), *more)

    landed = spark.read.parquet(warehouse.write(run, {"landed": classify_lines(lines, facts())})["landed"])
    new = warehouse.write(
        run,
        {
            "quarantine": landed.where(F.col("class") == "broken").select(*LINE_KEY, "landed_at", "line"),
            "request_log": landed.where(F.col("class") == "inserted").select(*LOG_FIELDS),
        },
    )
    reports = warehouse.write(run, standard_reports(facts(new["request_log"])))
    cells = report_cells({name: spark.read.parquet(path) for name, path in reports.items()})
    warehouse.write(run, {"serving_cells": merge_cells(warehouse.read("serving_cells", run), cells)})
    warehouse.switch(run, add=new, replace=[*reports, "serving_cells"])
    counts = [F.count_if(F.col("class") == name).alias(f"{name}_lines") for name in LINE_CLASSES]
    return landed.groupBy("file_name").agg(count_rows().alias("lines"), *counts)
