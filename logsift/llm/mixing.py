"""Mixing sources of documents to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.columns import WORD
from logsift.sources.tables import stored

#: Bits of a document's hash that one histogram resolves, and histograms in a row.
_BITS, _LEVELS = 12, 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size of each source, as (source, source_size, target).

    ``sizes`` has source and source_size. Sources in code-point order, null last, take
    the weights in turn and share ``share`` times the total size by weight. No target
    exceeds ``most`` times its source's size; the rest is shared again by weight.

    With sources sorted by cap / weight, the capped ones come first. Fixing the first
    k caps leaves a certain amount per weight for the others; the right k is where
    that amount is largest, so one running sum replaces the repeated sharing.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("heavy", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.max(F.col("left") / F.col("heavy")).over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _cut_offs(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to each source how often all its documents are taken (times) and below which hash once more (cut).

    ``rows`` has source, size and hash. Sizes are summed by source and the top bits of
    the hash. The running sum shows the bucket in which the budget ends; only its
    documents enter the next, finer histogram. The last bucket, as a rule a single
    document, is taken if that brings the source nearer to its target.
    """
    times = F.floor(F.col("target") / F.col("source_size"))
    cuts = targets.where("source_size > 0").withColumn("times", times)
    cuts = stored(cuts.withColumn("budget", F.col("target") - F.col("times") * F.col("source_size")), "mixing")
    for level in range(1, _LEVELS + 1):
        bucket = F.shiftright("hash", _BITS * (_LEVELS - level)).alias("bucket")
        sums = rows.groupBy(F.col("source").alias("of"), bucket).agg(F.sum("size").alias("size"))
        same = F.col("source").eqNullSafe(F.col("of"))
        if level > 1:
            same &= F.shiftright("bucket", _BITS) == F.col("cut")
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        open_at = F.min(F.when(F.col("upto") > F.col("budget"), F.struct("bucket", "upto", "size")))
        ends = sums.join(cuts, same).withColumn("upto", upto).groupBy("source").agg(open_at.alias("end"))
        left = F.col("budget") - (F.col("end.upto") - F.col("end.size"))
        taken = (left >= F.col("end.size") / 2).cast("long") if level == _LEVELS else F.lit(0)
        cuts = stored(
            cuts.drop("cut")
            .join(ends.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("source", "source_size", "target", "times", left.alias("budget"), (F.col("end.bucket") + taken).alias("cut")),
            "mixing",
        )
    return cuts.drop("budget")


def _hash(id_col: str, text_col: str):
    """Places a document in its source's order; the same for every run."""
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - _BITS * _LEVELS)


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), _hash(id_col, text_col).alias("hash")
    )
    return stored(rows, "mixing")


def _plan(rows: DataFrame, options: dict) -> tuple[DataFrame, DataFrame]:
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, **options), "mixing")
    return targets, _cut_offs(rows, targets)


def mix_amounts(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """How much of each document a mixture takes that holds the sources at target weights.

    Returns one row per document: id, size (its words), source_size, target (of its
    source, see ``source_targets``, which takes the options) and taken: its size times
    the number of copies in the mixture. Reruns agree, since copies depend on a hash of
    id and text alone; rows equal in both rise and fall together. Null texts have size
    0, and a null source is a source of its own.
    """
    rows = _measured(docs, id_col, text_col, source_col)
    targets, cuts = _plan(rows, options)
    cuts = cuts.select(F.col("source").alias("of"), "times", "cut")
    plan = stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mixing")
    plan = plan.withColumnRenamed("source", "of")
    copies = F.coalesce(F.col("times") + (F.col("hash") < F.col("cut")).cast("long"), F.lit(0))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * copies).alias("taken")
    )


def mix_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """The mixture itself: each document, with all its columns, as often as ``mix_amounts`` takes it."""
    _, cuts = _plan(_measured(docs, id_col, text_col, source_col), options)
    rows = docs.select(F.col(source_col).alias("source"), _hash(id_col, text_col).alias("hash"), F.struct("*").alias("row"))
    cuts = cuts.select(F.col("source").alias("of"), "times", "cut")
    copies = F.col("times") + (F.col("hash") < F.col("cut")).cast("long")
    mixed = rows.join(cuts, F.col("source").eqNullSafe(F.col("of"))).where(copies > 0)
    return mixed.select("row", F.explode(F.sequence(F.lit(1), copies))).select("row.*")
