"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.sources.tables import stored

#: Sets of four of a fingerprint's eight bytes. Whichever three bytes differ, one set
#: leaves all of them out: these 14 sets cover every three positions exactly once.
BYTE_SETS = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
#: Shingles whose bits are counted at once.
_SLICE = 1 << 16
#: Fingerprints compared with each other in one group, at most about twice as many.
_BLOCK = 1024


def fingerprint(text: str | None, words: int = 3) -> int:
    """The signed 64-bit SimHash of the text's shingles of ``words`` words.

    Letters A-Z are lower-cased and words split at ASCII white space. A shorter text
    is one shingle; a null text or one without words has fingerprint zero.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    total = max(1, len(tokens) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for i in range(0, total, _SLICE):
        part = hashes[i : i + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """One row per document: its id, a hash of its text (to tell rows of one id apart) and its fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((fingerprint(x.as_py(), words) for x in batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), prints], ["id", "text_hash", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, text_hash long, print long")


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what is within ``max_bits``: as few as needed, not all pairs.

    For each member reached, the bytes it shares with those not yet reached are
    tallied. Only members that share enough are compared bit by bit.
    """
    rest, links = prints, []
    while rest.size > 1:
        start, rest = rest[0], rest[1:]
        reached = [start]
        while reached and rest.size:
            near = rest ^ reached.pop()
            shared = (near.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            close = shared >= 8 - max_bits
            close[close] = np.bitwise_count(near[close]) <= max_bits
            found = rest[close].tolist()
            links += [(x, int(start)) for x in found]
            reached += rest[close].tolist()
            rest = rest[~close]
    return links


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` (3 at most) bits of each other.

    ``prints`` has one column of distinct fingerprints. Fingerprints that differ in at
    most three bits share at least five of their eight bytes, so they meet in the
    posting list of one of ``BYTE_SETS``. A long posting list is cut into blocks and
    each pair of blocks is one group, so that no task holds a whole list. A group
    gives as many links as it needs to connect its members.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    masks = [sum(0xFF << 8 * i for i in c) for c in BYTE_SETS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("byte_set"), F.col("print").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)))
    postings = prints.select("print", F.inline(keys))
    lengths = postings.groupBy("byte_set", "shared").count()
    long_lists = stored(lengths.where(F.col("count") > _BLOCK), "simhash")
    blocks = F.coalesce(F.ceil(F.col("count") / _BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    groups = (
        postings.join(long_lists, ["byte_set", "shared"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("byte_set", "shared", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("print").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                links = _spanning_links(np.sort(members.values.to_numpy()), max_bits)
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    return groups.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per document: id, text_hash, fingerprint (16 hexadecimal digits),
    component_id (the smallest id in its group) and component_text_hash (of the row
    with that id; the smallest if rows share the id). Null ids come last in a group;
    only a group of nothing else has a null component_id. Other columns of ``docs``
    play no part.
    """
    rows = stored(fingerprints(docs, id_col, text_col, words), "simhash")
    first = F.struct(F.col("id").isNull().alias("last"), "id", "text_hash")
    prints = stored(rows.groupBy("print").agg(F.min(first).alias("first")), "simhash")
    roots = connected_components(near_links(prints.select("print"), max_bits)).withColumnRenamed("node", "print")
    linked = prints.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    firsts = stored(linked.groupBy("root").agg(F.min("first").alias("kept")), "simhash")
    kept = stored(linked.join(firsts, "root").select("print", "kept"), "simhash")
    return rows.join(kept, "print").select(
        F.col("id").alias(id_col),
        "text_hash",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("kept.id").alias("component_id"),
        F.col("kept.text_hash").alias("component_text_hash"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    The document with the smallest id stays. Of rows equal in id and text, one stays.
    """
    groups = near_duplicates(docs, id_col, text_col, **options)
    stays = F.col(id_col).eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("component_text_hash"))
    kept = groups.where(stays).groupBy(F.col(id_col).alias("id"), "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    kept = stored(kept, "simhash")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.struct("*").alias("row"))

    def only(chosen: DataFrame) -> DataFrame:
        return rows.join(chosen, rows["id"].eqNullSafe(chosen["id"]) & (rows["text_hash"] == chosen["text_hash"]), "left_semi")

    # Texts move once more only where rows repeat.
    repeated = stored(kept.where("copies > 1"), "simhash")
    once = only(kept.where("copies = 1"))
    return once.unionByName(only(repeated).dropDuplicates(["id", "text_hash"])).select("row.*")
