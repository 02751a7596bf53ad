"""Copies of the request log for people outside: no user can be recognised, yet their requests stay linked."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.columns import count_rows, utc_date
from logsift.sources.tables import stored

#: What outsiders may see of where and when a request happened.
SHARED_PLACE = ("day", "region", "service", "endpoint")
_DETAILS = ("level", "status_code", "response_time")


def new_key(spark: SparkSession, path: str) -> None:
    """Store a new random secret key. Whoever can read it can turn tokens back into user ids."""
    spark.createDataFrame([(secrets.token_bytes(32),)], "secret binary").write.parquet(path)


def user_token(user_id: Column, key_path: str) -> Column:
    """A token that stands for a user under the secret key stored at ``key_path``.

    The id is encrypted as a single AES block, so two users never share a token and the
    same key always gives the same one. Tasks read the key from its file: query plans and
    event logs hold the path alone.
    """
    key = SparkSession.active().read.schema("secret binary").parquet(key_path).scalar()
    eight_bytes = F.unhex(F.lpad(F.hex(user_id), 16, "0"))
    return F.hex(F.aes_encrypt(eight_bytes, key, F.lit("ECB")))


def share_logs(logs: DataFrame, key_path: str, dst: str, k: int = 5) -> None:
    """Write the shared copy to ``dst`` and the number of shared and withheld rows to ``<dst>-counts``.

    Rows whose day, region, service and endpoint are shared by fewer than ``k`` different
    users are withheld. Rows are sorted within each file, since their order in the log
    would tell the order of the requests. They are spread evenly before, which bounds
    what one task has to sort.
    """
    placed = logs.withColumn("day", utc_date("timestamp"))
    groups = stored(
        placed.groupBy(*SHARED_PLACE, "user_id")
        .agg(count_rows().alias("requests"))
        .groupBy(*SHARED_PLACE)
        .agg(F.sum("requests").alias("requests"), (F.count("user_id") >= k).alias("shared")),
        "shared_groups",
    )
    open_groups = groups.where("shared").select(*(F.col(name).alias(f"open_{name}") for name in SHARED_PLACE))
    same = [F.col(name).eqNullSafe(F.col(f"open_{name}")) for name in SHARED_PLACE]
    shared = placed.join(open_groups, same, "left_semi")
    spread = shared.select(*SHARED_PLACE, *_DETAILS, "user_id").repartition(*SHARED_PLACE, *_DETAILS, "user_id")
    columns = [*SHARED_PLACE, *_DETAILS, user_token(F.col("user_id"), key_path).alias("user_token")]
    spread.select(*columns).sortWithinPartitions(*SHARED_PLACE, "user_token", *_DETAILS).write.parquet(dst)
    rows = [F.coalesce(F.sum(F.when(test, F.col("requests"))), F.lit(0)) for test in (F.col("shared"), ~F.col("shared"))]
    groups.select(rows[0].alias("shared_rows"), rows[1].alias("withheld_rows")).write.parquet(f"{dst}-counts")
