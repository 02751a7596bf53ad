"""Token ids of a corpus in compressed files that can be searched."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.byte_ids import byte_ids
from logsift.llm.wavelet import WaveletMatrix, bit_planes


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    *,
    end_id: int = 0,
    matrix_ids: int = 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the token ids of all documents, each closed by ``end_id``, by rising document id.

    Each file holds a range of document ids as wavelet matrices, one row per matrix:
    shard (the file's place among all), start (ids before it in the file), its documents
    with their lengths, and the bit planes. A matrix ends after the document that brings
    it to ``matrix_ids`` ids, so a task holds no more than that and one document. A null
    text counts as empty; documents without an id come first; repeated rows are all
    kept. The tokenizer is a byte-level one, by default byte_bpe_50k.json in the folder
    that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = end_id.to_bytes(4, "little")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, start = byte_ids(tokenizer_file), 0
        documents: list[object] = []
        texts: list[bytes] = []
        held = 0

        def matrix() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = {
                "shard": TaskContext.get().partitionId(),
                "start": start,
                "size": len(ids),
                "lengths": [len(t) // 4 for t in texts],
                "planes": bit_planes(ids, max(tokenizer.size - 1, end_id).bit_length()),
            }
            names = pa.array([documents], pa.list_(kind))
            return pa.RecordBatch.from_arrays([names, *(pa.array([x]) for x in row.values())], ["ids", *row])

        for batch in batches:
            kind = batch.schema.field("id").type
            for name, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                texts.append(tokenizer.ids(text.as_py()) + end)
                documents.append(name)
                held += len(texts[-1]) // 4
                if held >= matrix_ids:
                    yield matrix()
                    start, held, documents, texts = start + held, 0, [], []
        if texts:
            yield matrix()

    schema = f"ids array<{dict(rows.dtypes)['id']}>, shard long, start long, size long, lengths array<long>, planes array<binary>"
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)


def _matrices(spark: SparkSession, path: str) -> DataFrame:
    """The stored matrices, with start counted from the first id of the corpus."""
    stored = spark.read.parquet(path)
    # One row per file: their number follows from the cluster's settings, not from the data.
    files = stored.groupBy("shard").agg(F.max(F.col("start") + F.col("size")).alias("all"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("shard", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(before), "shard").withColumn("start", F.col("start") + F.col("before"))


def _read(spark: SparkSession, path: str, columns: str, of: Callable[[dict], list]) -> DataFrame:
    """One row per document or occurrence, from each matrix alone."""
    matrices = _matrices(spark, path).select("ids", "start", "size", "lengths", "planes")
    kind = dict(matrices.dtypes)["ids"].removeprefix("array<").removesuffix(">")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "ids"}
                which, *values = of(row)
                yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values.take(pa.array(which)), *map(pa.array, values)], ["id", *(c.split()[0] for c in columns.split(", "))])

    return matrices.mapInArrow(run, f"id {kind}, {columns}")


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files: id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds them as little-endian 32-bit numbers, the closing id included.
    """

    def documents(row: dict) -> list:
        ids = WaveletMatrix(row["planes"], row["size"]).ids().astype("<u4").tobytes()
        lengths = np.array(row["lengths"], np.int64)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        return [np.arange(len(lengths)), row["start"] + starts, lengths, [ids[4 * a : 4 * b] for a, b in zip(starts, ends)]]

    return _read(spark, path, "start long, n_tokens long, ids binary", documents).withColumnRenamed("id", id_col)


def find_token(spark: SparkSession, path: str, token: int, id_col: str = "doc_id") -> DataFrame:
    """Every occurrence of a token id in the files: document and place (from 0), found without reading the other ids."""

    def occurrences(row: dict) -> list:
        places = WaveletMatrix(row["planes"], row["size"]).places(token)
        ends = np.cumsum(row["lengths"])
        which = np.searchsorted(ends, places, side="right")
        return [which, places - ends[which] + np.array(row["lengths"], np.int64)[which]]

    return _read(spark, path, "place long", occurrences).withColumnRenamed("id", id_col)
