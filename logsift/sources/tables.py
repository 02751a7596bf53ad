"""Readers for stored tables.

A table is a folder (or single file) of Parquet, ORC or JSON below a base
location; the base may be any Hadoop URI (``file:``, ``s3a:``, ``hdfs:``).
Readers are lazy: column pruning and filter pushdown reach the scan because
operators only ever select what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.schema import LOG_SCHEMA
from logsift.session import work_dir


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored table with its own stored schema."""
    return spark.read.format(fmt).load(path)


def read_named(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as ``<base>/<name>.parquet``."""
    return read_table(spark, table_path(base, name))


def read_request_log(spark: SparkSession, base: str) -> DataFrame:
    """The typed log fact table, projected to the twelve log fields."""
    return read_named(spark, base, "request_log").select(*LOG_SCHEMA.fieldNames())


def storage_options(endpoint: str, *, path_style: bool = True, ssl: bool = False) -> dict[str, str]:
    """Hadoop settings that point s3a:// paths at an S3-compatible object store.

    Pass the result to ``SparkSession.builder.config(map=...)``. Credentials are
    not taken here: the Hadoop credential provider chain supplies them.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The table outlives any executor, later steps don't repeat the work behind it,
    and Spark knows its size: it broadcasts the table in a join when it is small
    and splits hot keys of a shuffled join when it isn't.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
