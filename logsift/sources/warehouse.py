"""Tables that change in whole steps, so that a job stopped half-way can simply run again.

A run writes all its results to new folders, then makes them current together with a
single entry in a log. Nothing that readers use is touched before. Started again under
the same name, a run goes on after the folders it has finished, and a run that is
complete changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession

_LOG = "number long, run string, table_name string, path string, change string"
_FIELDS = [field.split()[0] for field in _LOG.split(", ")]


class Warehouse:
    """Tables under one folder, each made of one or more Parquet folders.

    The log says which folder each run wrote for a table, and whether it was then added
    to the table or replaced all of it. One run at a time may write. Folders that no
    table uses any more are listed by ``outdated``, for the storage's own clean-up.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = folder.rstrip("/")
        self._log_path = f"{self._folder}/log"
        spark.createDataFrame([], _LOG).write.mode("ignore").parquet(self._log_path)
        # A few rows for each run; read once, then kept up to date by this one writer.
        self._log: list[Row] = spark.read.schema(_LOG).parquet(self._log_path).orderBy("number").collect()

    def _append(self, entries: Iterable[tuple[str, str, str, str]]) -> None:
        rows = [Row(*_FIELDS)(len(self._log) + i, *entry) for i, entry in enumerate(entries)]
        if rows:
            # One file, so that the entries appear together or not at all.
            self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(self._log_path)
            self._log += rows

    def parts(self, table: str, before: str | None = None) -> list[str]:
        """The folders of a table now, or as they were before a run changed it."""
        parts: list[str] = []
        for entry in self._log:
            if entry.change != "written" and entry.run == before:
                break
            if entry.table_name == table and entry.change != "written":
                parts = [*parts, entry.path] if entry.change == "added" else [entry.path]
        return parts

    def read(self, table: str, before: str | None = None) -> DataFrame:
        return self.spark.read.parquet(*self.parts(table, before))

    def adopt(self, table: str, path: str) -> None:
        """Start a table with an existing Parquet folder, which is left where it is; a table that exists stays."""
        if not self.parts(table):
            self._append([("", table, path, "replaced")])

    def write(self, run: str, results: dict[str, DataFrame]) -> dict[str, str]:
        """Write a run's results for some tables, at the same time, unless it has done so before; returns their folders."""
        done = {e.table_name: e.path for e in self._log if e.run == run and e.change == "written"}

        def save(table: str) -> str:
            path = f"{self._folder}/{table}/{uuid.uuid4().hex}"
            results[table].write.option("compression", "zstd").parquet(path)
            return path

        missing = [table for table in results if table not in done]
        with ThreadPoolExecutor(max(1, len(missing))) as pool:
            new = dict(zip(missing, pool.map(save, missing)))
        self._append((run, table, path, "written") for table, path in new.items())
        return {table: (done | new)[table] for table in results}

    def switch(
        self, run: str, *, add: Iterable[str] = (), replace: Iterable[str] = (), keep: dict[str, list[str]] | None = None
    ) -> None:
        """Make a run's results current in all these tables at once, unless that has happened.

        ``keep`` names the older folders that a replaced table goes on using.
        """
        log = self._log
        if any(e.run == run and e.change != "written" for e in log):
            return
        paths = {e.table_name: e.path for e in log if e.run == run}
        changes = [(table, "added") for table in add] + [(table, "replaced") for table in replace]
        kept = [(run, table, path, "added") for table, parts in (keep or {}).items() for path in parts]
        self._append([*((run, table, paths[table], change) for table, change in changes), *kept])

    def outdated(self) -> list[str]:
        """Folders below this one that no table uses any more, results of unfinished runs excepted."""
        log = self._log
        finished = {e.run for e in log if e.change != "written"}
        used = {path for table in {e.table_name for e in log} for path in self.parts(table)}
        mine = {e.path for e in log if e.run in finished and e.path.startswith(f"{self._folder}/")}
        return sorted(mine - used)
