"""The landing zone: raw log lines as object storage hands them over.

A landed line is ``(file_name, line_no, landed_at, line)``. The same file can be
listed more than once; such copies are identical, so ``(file_name, line_no)``
identifies a line. A retried delivery (``*.retry.jsonl``) is a file of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.columns import count_rows, exact_div
from logsift.sources.json_lines import is_blank, parse_lines, read_json_logs
from logsift.sources.formats import write_parquet
from logsift.sources.tables import stored

LINE_KEY = ["file_name", "line_no"]

RAW_ZONE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no)."""
    return lines.dropDuplicates(LINE_KEY)


def land_raw_logs(lines: DataFrame, dst: str) -> None:
    """Copy landed lines into the raw zone unparsed, one partition per source file.

    Lines keep their exact text (empty lines and trailing carriage returns
    included). Overwrite is dynamic, so landing a file again replaces only that
    file's partition. Rows are range-partitioned by (file, line number), so each
    task writes few file folders and a very large file is split over many tasks.
    """
    raw = distinct_lines(lines).select(
        "line_no", "line", "landed_at", F.col("file_name").alias("source_file")
    )
    (
        raw.repartitionByRange("source_file", "line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(dst)
    )


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    # The file name is a partition value; reading it as text keeps it verbatim.
    return (
        spark.read.schema(RAW_ZONE_SCHEMA)
        .parquet(path)
        .select("source_file", "line_no", "line", "landed_at")
    )


def read_landing_files(spark: SparkSession, path: str, *, path_glob: str = "*.jsonl") -> DataFrame:
    """Landed files read straight from storage as landed lines.

    Lines are numbered from 1 in each file; a carriage return before a newline stays
    part of the line. The landing time is the file's modification time. An unreadable
    file fails the job.

    A large file is read in several blocks by different tasks. Lines are numbered
    within their block first, and the line counts of the blocks before, a small
    table, are then added.
    """
    place = F.monotonically_increasing_id()
    lines = (
        spark.read.option("ignoreCorruptFiles", "false")
        .option("ignoreMissingFiles", "false")
        .option("pathGlobFilter", path_glob)
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            place.alias("place"),
            F.col("value").alias("line"),
        )
    )
    counts = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), count_rows().alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1
    blocks = stored(counts.select("file_name", "block", before.alias("shift")), "landing_blocks")
    line_no = (F.col("place") + F.col("shift")).alias("line_no")
    return lines.join(blocks, ["file_name", "block"]).select("file_name", line_no, "landed_at", "line")


def file_manifest(lines: DataFrame) -> DataFrame:
    """Per landed file: distinct lines, bytes (UTF-8 text plus newline), blank lines, landing time.

    Only narrow columns (lengths and flags, not the text) are shuffled.
    """
    narrow = lines.select(
        *LINE_KEY,
        "landed_at",
        (F.octet_length("line") + F.lit(1)).alias("_bytes"),
        is_blank("line").alias("_blank"),
    )
    return (
        distinct_lines(narrow)
        .groupBy("file_name")
        .agg(
            count_rows().alias("line_count"),
            F.sum("_bytes").cast("long").alias("size_bytes"),
            F.count_if("_blank").alias("blank_lines"),
            F.max("landed_at").alias("landed_at"),
        )
    )


FILE_MANIFEST_SQL = """
SELECT file_name, count(*) AS line_count, sum(octet_length(encode(line)) + 1)::BIGINT AS size_bytes,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \\t\\n\\r\\f\\v]*')) AS blank_lines,
       max(landed_at) AS landed_at
FROM (SELECT DISTINCT file_name, line_no, landed_at, line FROM log_lines) d
GROUP BY file_name
"""

LAND_RAW_LOGS_SQL = """
SELECT DISTINCT file_name AS source_file, line_no, line, landed_at FROM log_lines
"""


def _write_counted(parsed: DataFrame, dst: str) -> int:
    # The row count is observed during the write itself, so the input is scanned once.
    seen = Observation("ingested")
    write_parquet(parsed.observe(seen, count_rows().alias("rows")), dst)
    return int(seen.get["rows"])


def convert_landed_lines(lines: DataFrame, dst: str) -> int:
    """Parse landed lines with the fixed log schema and overwrite the Parquet fact table.

    Nothing is de-duplicated: every non-blank line gives exactly one row.
    Returns the number of rows written.
    """
    return _write_counted(parse_lines(lines), dst)


def convert_json_logs(spark: SparkSession, src: str, dst: str, *, path_glob: str = "*.json*") -> int:
    """Read JSON-lines log files under ``src`` and overwrite the Parquet fact table at ``dst``.

    The same parsing rules apply as for landed lines; an unreadable file fails
    the job. Returns the number of rows written.
    """
    parsed = read_json_logs(spark, src, path_glob=path_glob).drop("file_name")
    return _write_counted(parsed, dst)


def landing_gaps(arrived: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """The runs of lines that each file lost on its way, with the times of the lines around them.

    ``arrived`` has file_name, line_no, file_lines (lines sent) and timestamp. Returns
    first_line, last_line and missing_lines of each unbroken run, and before_at and
    after_at, null at the ends of a file. Neighbouring lines are compared within blocks of
    ``block_lines`` numbers and then across blocks, so a large file is split over tasks.
    """
    block = exact_div(F.col("line_no") - 1, block_lines).alias("block")
    lines = arrived.groupBy("file_name", "line_no", block).agg(F.max("file_lines").alias("sent"), F.max("timestamp").alias("at"))
    here = F.struct(F.col("line_no").alias("line"), F.col("at"))

    def runs(pairs: DataFrame) -> DataFrame:
        lost = pairs.where(F.col("after.line") - F.col("before.line") > 1)
        first, last = F.col("before.line") + 1, F.col("after.line") - 1
        return lost.select(
            "file_name",
            first.alias("first_line"),
            last.alias("last_line"),
            (last - first + 1).alias("missing_lines"),
            F.col("before.at").alias("before_at"),
            F.col("after.at").alias("after_at"),
        )

    inside = Window.partitionBy("file_name", "block").orderBy("line_no")
    within = lines.select("file_name", here.alias("before"), F.lead(here).over(inside).alias("after"))

    blocks = lines.groupBy("file_name", "block").agg(
        F.min(here).alias("first"), F.max(here).alias("last"), F.max(F.greatest("sent", "line_no")).alias("sent")
    )
    nothing = F.lit(None).cast("timestamp").alias("at")
    by_block = Window.partitionBy("file_name").orderBy("block")
    length = F.max("sent").over(Window.partitionBy("file_name"))
    start = F.coalesce(F.lag("last").over(by_block), F.struct(F.lit(0).cast("long").alias("line"), nothing))
    end = F.when(F.lead("block").over(by_block).isNull(), F.struct((length + 1).alias("line"), nothing))
    blocks = blocks.select("file_name", "first", "last", start.alias("start"), end.alias("end"))
    sides = (F.struct(F.col(x).alias("before"), F.col(y).alias("after")) for x, y in (("start", "first"), ("last", "end")))
    ends = blocks.select("file_name", F.explode(F.array(*sides)).alias("pair"))
    return runs(within).unionByName(runs(ends.select("file_name", "pair.*")))


LANDING_GAPS_SQL = """
WITH lines AS (
  SELECT file_name, line_no, max("timestamp") AS moment, greatest(max(file_lines), line_no) AS sent
  FROM edge_requests GROUP BY file_name, line_no),
ends AS (
  SELECT file_name, line_no, moment FROM lines
  UNION ALL SELECT file_name, 0, NULL FROM lines GROUP BY file_name
  UNION ALL SELECT file_name, max(sent) + 1, NULL FROM lines GROUP BY file_name),
pairs AS (
  SELECT file_name, line_no, moment, lead(line_no) OVER f AS next_no, lead(moment) OVER f AS next_moment
  FROM ends WINDOW f AS (PARTITION BY file_name ORDER BY line_no))
SELECT file_name, line_no + 1 AS first_line, next_no - 1 AS last_line, next_no - line_no - 1 AS missing_lines,
       moment AS before_at, next_moment AS after_at
FROM pairs WHERE next_no - line_no > 1
"""
