"""How many requests a service handles at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import MICROS_PER_HOUR, exact_div

_SLOT = 1_000_000


def peak_concurrency(logs: DataFrame) -> DataFrame:
    """Per service and UTC clock hour: the most requests in flight at one moment, when first, and the mean.

    A request is in flight from its timestamp until response_time milliseconds later, and
    counts in every hour that it touches. Requests without a timestamp or with a
    response_time that is null or not above 0 are left out.

    Starts and ends are added up within seconds first; a busy hour then only has its
    seconds left to go through in order.
    """
    start = F.unix_micros("timestamp")
    hours = F.sequence(exact_div(F.col("start"), MICROS_PER_HOUR), exact_div(F.col("end") - 1, MICROS_PER_HOUR))
    opens = F.col("hour") * MICROS_PER_HOUR
    begin, end = F.greatest("start", opens), F.col("end")
    events = F.array(F.struct(begin.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    slot = ["service", "hour", "slot"]
    changes = (
        logs.where(F.col("timestamp").isNotNull() & (F.col("response_time") > 0))
        .select("service", start.alias("start"), (start + F.col("response_time").cast("long") * 1000).alias("end"))
        .select("service", "start", "end", F.explode(hours).alias("hour"))
        .select("service", "hour", F.inline(events))
        # An end at or after the end of the hour changes nothing within it.
        .where(F.col("at") < opens + MICROS_PER_HOUR)
        .withColumn("slot", exact_div(F.col("at"), _SLOT))
    )
    # Counts all changes of the same moment at once.
    in_slot = F.sum("change").over(Window.partitionBy(*slot).orderBy("at"))
    left = F.col("change") * (opens + MICROS_PER_HOUR - F.col("at"))
    slots = (
        changes.select(*slot, "change", left.alias("left"), F.struct(in_slot.alias("n"), (-F.col("at")).alias("at")).alias("top"))
        .groupBy(*slot)
        .agg(F.sum("change").alias("change"), F.sum("left").alias("left"), F.max("top").alias("top"))
    )
    earlier = Window.partitionBy("service", "hour").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    top = F.struct((carried + F.col("top.n")).alias("n"), F.col("top.at").alias("at"))
    return (
        slots.select("service", "hour", "left", top.alias("top"))
        .groupBy("service", "hour")
        .agg(F.max("top").alias("top"), F.sum(F.col("left").cast("decimal(20,0)")).alias("busy"))
        .select(
            "service",
            F.timestamp_micros(opens).alias("hour_start"),
            F.col("top.n").alias("peak_requests"),
            F.timestamp_micros(-F.col("top.at")).alias("peak_at"),
            (F.col("busy").cast("double") / MICROS_PER_HOUR).alias("avg_requests"),
        )
    )


PEAK_CONCURRENCY_SQL = """
WITH spans AS (
  SELECT service, epoch_us("timestamp") AS s, epoch_us("timestamp") + response_time::BIGINT * 1000 AS e
  FROM request_log WHERE "timestamp" IS NOT NULL AND response_time > 0),
pieces AS (
  SELECT service, h, greatest(s, h * 3600000000) AS s, least(e, (h + 1) * 3600000000) AS e
  FROM (SELECT *, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM spans)),
changes AS (
  SELECT service, h, moment, sum(change) AS change
  FROM (SELECT service, h, s AS moment, 1 AS change FROM pieces UNION ALL SELECT service, h, e, -1 FROM pieces)
  GROUP BY ALL),
levels AS (SELECT *, sum(change) OVER (PARTITION BY service, h ORDER BY moment) AS n FROM changes),
tops AS (SELECT service, h, max(n) AS n FROM levels GROUP BY ALL)
SELECT t.service, make_timestamptz(t.h * 3600000000) AS hour_start, t.n::BIGINT AS peak_requests,
       make_timestamptz((SELECT min(moment) FROM levels l WHERE l.service IS NOT DISTINCT FROM t.service AND l.h = t.h AND l.n = t.n))
         AS peak_at,
       (SELECT sum(e - s) FROM pieces p WHERE p.service IS NOT DISTINCT FROM t.service AND p.h = t.h)::DOUBLE / 3600000000
         AS avg_requests
FROM tops t
"""
