"""Erasing everything that the log stores hold about given users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.sources.warehouse import Warehouse

_KEY = r'(?<!\\)"user_id"\s*:\s*'
#: A user id in a landed line, in quotes or bare. Where the line breaks off, the digits so far count.
_IDS = (_KEY + r'"([0-9]+)(?:"|\s*\z)', _KEY + r"([0-9]+)(?=[\s,}\]]|\z)")


def line_names_user(line: str, user_ids: Sequence[int]) -> Column:
    """True when a landed line, whole or broken off, holds the key ``user_id`` at any depth with one of the ids."""
    found = F.concat(*(F.regexp_extract_all(line, F.lit(pattern), F.lit(1)) for pattern in _IDS))
    return F.exists(found, lambda value: value.isin([str(i) for i in user_ids]))


def cell_names_user(user_ids: Sequence[int]) -> Column:
    """True for cells of the published top users whose row key ends in one of the ids."""
    named = F.regexp_extract("row_key", r"^user_[0-9]+_(-?[0-9]+)\z", 1)
    return (F.col("table_name") == "top_users") & named.isin([str(i) for i in user_ids])


def erase_users(warehouse: Warehouse, user_ids: Sequence[int], run: str) -> DataFrame:
    """Erase users from the tables ``request_log``, ``log_lines`` and ``serving_cells`` of a warehouse.

    Each table is written anew without their rows, then all three switch to the new
    versions together. If the run stops before, the same call finishes it. Older versions
    stay on storage until the folders that ``Warehouse.outdated`` lists are cleaned up.
    Returns, per table, its rows before, those removed and those kept.
    """
    named = {
        "request_log": F.col("user_id").isin(list(user_ids)),
        "log_lines": line_names_user("line", user_ids),
        "serving_cells": cell_names_user(user_ids),
    }
    old = {table: warehouse.read(table, run) for table in named}
    new = warehouse.write(run, {table: old[table].where(~F.coalesce(hit, F.lit(False))) for table, hit in named.items()})
    warehouse.switch(run, replace=named)
    # Row counts come from the files' footers.
    counts = [(table, old[table].count(), warehouse.spark.read.parquet(path).count()) for table, path in new.items()]
    rows = [(table, before, before - kept, kept) for table, before, kept in counts]
    return warehouse.spark.createDataFrame(rows, "store string, rows_before long, rows_removed long, rows_kept long")
