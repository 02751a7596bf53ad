"""The ways that many visits take through the site."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import count_rows, exact_div
from logsift.sources.tables import stored

_PAUSE = 30 * 60 * 1_000_000


def visits_by_slot(requests: DataFrame) -> DataFrame:
    """Each visit's requests, in arrays of half an hour: visitor_id, visit, slot, steps.

    A visit ends with a pause of 30 minutes or more; ``visit`` is the time of its first
    request. ``steps`` holds each moment with its endpoints. Two requests within a slot
    are always less than the pause apart, so only the slots' ends are compared, and a
    visitor who never pauses has few of those.
    """
    known = F.col("visitor_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("endpoint").isNotNull()
    at = F.unix_micros("timestamp")
    slots = stored(
        requests.where(known)
        .groupBy("visitor_id", at.alias("at"))
        .agg(F.collect_set("endpoint").alias("endpoints"))
        .groupBy("visitor_id", exact_div(F.col("at"), _PAUSE).alias("slot"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.collect_list(F.struct("at", "endpoints")).alias("steps")),
        "visit_slots",
    )
    in_order = Window.partitionBy("visitor_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    starts = slots.select("visitor_id", "slot", "first", F.when(pause < _PAUSE, False).otherwise(True).alias("starts"))
    visit = F.last(F.when(F.col("starts"), F.col("first")), ignorenulls=True).over(in_order)
    return slots.join(starts.select("visitor_id", "slot", visit.alias("visit")), ["visitor_id", "slot"]).select(
        "visitor_id", "visit", "slot", "steps"
    )


def frequent_paths(requests: DataFrame, least_pct: float = 1.0) -> DataFrame:
    """Paths of two or more endpoints that at least two visits and ``least_pct`` percent of all visits contain.

    A visit contains a path if it requests these endpoints in this order at increasing
    times; others may lie between. Requests without a visitor, time or endpoint are left
    out. Returns path, visits and share_pct.

    No frequent path is longer than the visits that must contain it, which gives a greatest
    length. A visit that has gone through all its endpoints in that many separate slots
    contains every path it ever can, so the rest of it is not looked at. That keeps
    visits that never end, such as crawlers, short enough to be one sequence each.
    """
    spark = requests.sparkSession
    visit = ["visitor_id", "visit"]
    slots = stored(visits_by_slot(requests), "visits")
    lengths = slots.groupBy(*visit).agg(F.sum(F.size("steps")).alias("length")).groupBy("length").agg(count_rows().alias("visits"))
    longer = F.sum("visits").over(Window.orderBy(F.desc("length")))
    total = lengths.agg(F.sum("visits")).first()[0] or 0
    least = max(2, math.ceil(Fraction(str(least_pct)) * total / 100))
    longest = lengths.withColumn("longer", longer).where(F.col("longer") >= least).agg(F.max("length")).first()[0] or 0
    nothing = spark.createDataFrame([], "path array<string>, visits long, share_pct double")
    if longest < 2:
        return nothing

    seen = F.array_distinct(F.flatten("steps.endpoints"))
    endpoints = slots.select(*visit, F.explode(seen).alias("endpoint")).distinct()
    common = endpoints.groupBy("endpoint").agg(count_rows().alias("visits")).where(F.col("visits") >= least)
    endpoints = endpoints.join(common, "endpoint", "left_semi")
    # Slots that hold all the common endpoints of their visit, counted until there are enough.
    variety = endpoints.groupBy(*visit).agg(count_rows().alias("variety"))
    in_slot = slots.select(*visit, "slot", F.explode(seen).alias("endpoint")).join(common, "endpoint", "left_semi")
    full = in_slot.groupBy(*visit, "slot").agg(count_rows().alias("variety")).join(variety, [*visit, "variety"])
    number = F.row_number().over(Window.partitionBy(*visit).orderBy("slot"))
    enough = full.withColumn("number", number).where(F.col("number") == longest).select(*visit, F.col("slot").alias("enough"))

    steps = F.array_sort(F.flatten(F.collect_list("steps")))
    sequences = stored(
        slots.join(enough, visit, "left")
        .where(F.col("enough").isNull() | (F.col("slot") <= F.col("enough")))
        .groupBy(*visit)
        .agg(steps.alias("steps"))
        .select(F.col("steps.endpoints").alias("sequence")),
        "visit_sequences",
    )
    # Half a visit less than the least number, so that rounding can't raise it.
    miner = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=int(longest), sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences)
    return found.where((F.size("sequence") > 1) & F.forall("sequence", lambda step: F.size(step) == 1)).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("visits"), (F.col("freq") / total * 100).alias("share_pct")
    )
