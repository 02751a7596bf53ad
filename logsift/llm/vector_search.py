"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.sources.tables import stored

#: Vectors in a shard (one KD-tree), in a leaf of its tree, and queries in a block.
_SHARD, _LEAF, _BLOCK = 8192, 128, 1024


def split_at_medians(vectors: np.ndarray, leaf: int = _LEAF) -> list[np.ndarray]:
    """The leaves of a KD-tree as row numbers: halves along the widest side of each box, down to ``leaf`` rows."""
    leaves, open_boxes = [], [np.arange(len(vectors))]
    while open_boxes:
        rows = open_boxes.pop()
        if len(rows) <= leaf:
            leaves.append(np.sort(rows))
            continue
        inside = vectors[rows]
        side = np.argmax(inside.max(axis=0) - inside.min(axis=0))
        order, half = np.argpartition(inside[:, side], len(rows) // 2), len(rows) // 2
        open_boxes += [rows[order[half:]], rows[order[:half]]]
    return leaves


def search_tree(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) of a shard for each query; scores of -inf fill empty places.

    ``ids`` must rise. A query visits leaves by falling bound, the largest product that
    any point of the leaf's box could have, and stops below its k-th best score so far.
    ``least`` holds k-th best scores known from other shards and is raised in place.
    """
    leaves = split_at_medians(vectors)
    low = np.stack([vectors[x].min(axis=0) for x in leaves])
    high = np.stack([vectors[x].max(axis=0) for x in leaves])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1)
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for step in range(len(leaves)):
        wanted = visits[:, step]
        active = np.flatnonzero(bounds[np.arange(len(queries)), wanted] >= least)
        if not active.size:
            break
        by_leaf = active[np.argsort(wanted[active], kind="stable")]
        for rows in np.split(by_leaf, np.flatnonzero(np.diff(wanted[by_leaf])) + 1):
            leaf = leaves[wanted[rows[0]]]
            products = queries[rows] @ vectors[leaf].T
            products[query_ids[rows][:, None] == ids[leaf]] = -np.inf
            better = products.max(axis=1) >= np.maximum(least[rows], scores[rows, -1])
            rows, products = rows[better], products[better]
            best = np.argsort(-products, axis=1, kind="stable")[:, :k]
            both = np.hstack([scores[rows], np.take_along_axis(products, best, axis=1)])
            whose = np.hstack([found[rows], ids[leaf][best]])
            order = np.lexsort((whose, -both), axis=-1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(both, order, axis=1), np.take_along_axis(whose, order, axis=1)
            least[rows] = np.maximum(least[rows], scores[rows, -1])
    return scores, found


def _packed(rows: DataFrame, group: str, size: int) -> DataFrame:
    """Pack vectors of one dimension into groups of up to about ``size``: one row with all ids and vectors of a group."""
    groups = max(1, -(-rows.count() // size))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id", kind="stable")
        vectors = np.stack(part["vector"].to_list()).astype(np.float64)
        return pd.DataFrame({"dimension": part["dimension"].iloc[:1], group: part[group].iloc[:1], f"{group}_ids": [part["id"].to_numpy(np.int64).tobytes()], f"{group}_vectors": [vectors.tobytes()]})

    dealt = rows.withColumn(group, F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    schema = f"dimension int, {group} long, {group}_ids binary, {group}_vectors binary"
    return stored(dealt.groupBy("dimension", group).applyInPandas(pack, schema), "vectors")


def top_products(
    vectors: DataFrame, *, k: int = 5, query_every: int = 50, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each vector whose id is divisible by ``query_every``, the k others with the largest inner products.

    Components x become floor(scale * x), so scores are whole numbers (exact below
    2**53). Returns query_id, rank (from 1), the other's id and score; of equal scores
    the smaller id comes first. Vectors that are null, empty or hold a null or
    non-finite component take no part, nor do null ids. Only vectors of the same
    length are compared. A query never finds rows with its own id; an id that
    repeats is one query, with the first of its vectors in order.

    Every block of queries meets every shard in one task, which keeps the k-th best
    scores of a block from shard to shard.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rounded = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")).cast("double"))
    rows = vectors.where(F.col(id_col).isNotNull() & finite & (F.size(vector_col) > 0))
    rows = stored(rows.select(F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("dimension"), rounded.alias("vector")), "vectors")
    shards = _packed(rows, "shard", _SHARD)
    queries = rows.where(F.col("id") % query_every == 0).groupBy("id").agg(F.min(F.struct("vector", "dimension")).alias("first"))
    blocks = _packed(stored(queries.select("id", "first.dimension", "first.vector"), "vectors"), "block", _BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[f"{x}_ids"], np.int64) for x in ("shard", "block"))
                inside, asked = (np.frombuffer(row[f"{x}_vectors"]).reshape(-1, row["dimension"]) for x in ("shard", "block"))
                known = least.setdefault((row["dimension"], row["block"]), np.full(len(query_ids), -np.inf))
                scores, found = search_tree(ids, inside, query_ids, asked, k, known)
                query, place = np.nonzero(scores > -np.inf)
                columns = [query_ids[query], found[query, place], scores[query, place].astype(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "id", "score"])

    # Blocks are much smaller than shards, so it is they that are sent to each shard.
    everywhere = shards.select("dimension", "shard").join(blocks, "dimension")
    pairs = everywhere.join(shards, ["dimension", "shard"]).sortWithinPartitions("dimension", "block")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = pairs.mapInArrow(run, "query_id long, id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
