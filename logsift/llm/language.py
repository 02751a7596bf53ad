"""Language identification with a string kernel."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots for hashed n-grams, the lengths of n-grams in bytes, and documents scored in one product.
_SLOTS, _LENGTHS, _BATCH = 8192, (1, 2, 3, 4), 256
#: ASCII signs, digits and white space, all read as a space.
_BLANKS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def presence(text: str) -> np.ndarray:
    """Which n-grams of 1 to 4 bytes a text holds, letter case aside, as places in a vector of 8,192."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_BLANKS) + b" ", np.uint8).astype(np.uint32)
    seen = np.zeros(_SLOTS, bool)
    grams = np.zeros(data.size, np.uint32)
    for length in _LENGTHS:
        grams = grams[: data.size - length + 1] * np.uint32(257) + data[length - 1 :]
        mixed = (grams + np.uint32(length)) * np.uint32(2654435761)
        seen[mixed >> np.uint32(32 - _SLOTS.bit_length() + 1)] = True
    return seen


def _unit_rows(seen: np.ndarray) -> np.ndarray:
    """Rows of length 1: their inner products are the normalized kernel, the share of n-grams in common."""
    rows = seen.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


class LanguageModel(NamedTuple):
    """Landmark texts as packed bits, and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def fit(seen: np.ndarray, languages: list[str], landmarks: int, ridge: float = 1e-2) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström features.

    The first rows of ``seen`` serve as landmarks. The inverse root of their kernel
    turns similarities to landmarks into features whose products approximate the kernel.
    """
    names = sorted(set(languages))
    rows = _unit_rows(seen).astype(np.float64)
    marks = rows[:landmarks]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = rows @ marks.T @ root
    wanted = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * len(rows) * np.eye(len(marks)) / 100, features.T @ wanted)
    return LanguageModel(names, np.packbits(seen[:landmarks], axis=1), (root @ solved).astype(np.float32))


def train(docs: DataFrame, *, sample: int = 3000, landmarks: int = 300, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit a model on about ``sample`` labelled documents, as many of each language as there are.

    Rows without a text, a letter or a language are left out; None if no others exist.
    The sample is chosen by a hash of the text, so reruns agree. Only bits that say
    which n-grams occur reach the driver, a kilobyte per document.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(rows.groupBy("lang").count().collect())
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / len(counts) / n))))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    chosen = rows.where(place < F.get(F.array(share), F.lit(0))[F.col("lang")] * (1 << 20)).select("lang", "text", place.alias("place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(presence(x.as_py())).tobytes() for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), pa.array(bits, pa.binary())], ["lang", "place", "bits"])

    # Copies of a text share a hash and count once.
    found = chosen.mapInArrow(run, "lang string, place long, bits binary").distinct().toPandas().sort_values(["place", "lang", "bits"])
    if found.empty:
        return None
    seen = np.unpackbits(np.frombuffer(b"".join(map(bytes, found["bits"])), np.uint8).reshape(len(found), -1), axis=1).astype(bool)
    return fit(seen, found["lang"].tolist(), min(landmarks, len(found)))


def predict(docs: DataFrame, model: LanguageModel | None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every document's whole text: id, lang_pred and score (0 to 1).

    A null text, one without a letter, and any text without a model get ``und`` and 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = model and _unit_rows(np.unpackbits(model.landmarks, axis=1)).T.copy()
        for batch in batches:
            for first in range(0, batch.num_rows, _BATCH):
                part = batch.slice(first, _BATCH)
                names, scores = ["und"] * part.num_rows, [0.0] * part.num_rows
                texts = [(i, t) for i, t in enumerate(part.column("text").to_pylist()) if model and t and any(map(str.isalpha, t))]
                if texts:
                    points = _unit_rows(np.stack([presence(t) for _, t in texts])) @ marks @ model.weights
                    for (i, _), best, point in zip(texts, points.argmax(axis=1), points.max(axis=1)):
                        names[i], scores[i] = model.languages[best], float(np.clip((point + 1) / 2, 0, 1))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names), pa.array(scores)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of documents, by checksum of the id, that training leaves out."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def identify_languages(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """Train on the documents not held out and predict the language of all: id, held_out, lang_pred, score."""
    model = train(docs.where(~held_out(id_col)), **options)
    return predict(docs, model, id_col=id_col).select(id_col, held_out(id_col).alias("held_out"), "lang_pred", "score")
