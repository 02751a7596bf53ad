"""Token counts of whole documents."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.transducer import token_counter

#: Characters counted at once; a longer text is counted alone.
_CHARS = 1_000_000


def _slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    part, chars = [], 0
    for text in texts:
        size = len(text or "")
        if part and chars + size > _CHARS:
            yield part
            part, chars = [], 0
        part.append(text)
        chars += size
    if part:
        yield part


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, *, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens of every document without tokenizing it.

    Returns one row per document: id, n_bytes (of the text in UTF-8), n_tokens and
    over_limit (more than ``limit`` tokens). A null text counts as empty. The default
    tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_file)
        for batch in batches:
            counts = [n for part in _slices(batch.column("text").to_pylist()) for n in counter.count(part)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), size.alias("n_bytes"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
