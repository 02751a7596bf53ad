"""Passages that several documents share, found by runs of content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.sources.tables import stored

#: One random number per byte value, for the rolling hash.
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
#: Bytes that the rolling hash covers (a power of two), the shortest chunk, and one cut in how many places beyond it.
_WINDOW, _LEAST, _ONE_IN = 16, 8, 24


def chunk_ends(data: bytes) -> list[int]:
    """Where chunks of a UTF-8 text end.

    A chunk ends where the gear hash of the last 16 bytes is small, so its ends depend
    on the text around them alone: text inserted before a passage moves its chunks but
    doesn't change them. Characters stay whole.
    """
    if not data:
        return []
    points = np.frombuffer(data, np.uint8)
    rolled, width = _GEAR[points], 1
    while width < _WINDOW:
        rolled[width:] += rolled[:-width] << np.uint32(width)
        width *= 2
    low = rolled[:-1] < np.uint32((1 << 32) // _ONE_IN)
    ends, last = [], 0
    for end in (np.flatnonzero(low & (points[1:] & 0xC0 != 0x80)) + 1).tolist():
        if end - last >= _LEAST:
            ends.append(end)
            last = end
    return [*ends, len(data)]


def text_windows(docs: DataFrame, least_chars: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of chunks that just reaches ``least_chars`` characters, one from each chunk on.

    Returns id, doc (a hash of id and text), digest, start and end in code points, and
    low and high: where the same window first and last starts in the document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, places = [], [], [[], [], [], []]
            for row, text in enumerate(batch.column("text")):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                if data:
                    cuts = np.array([0, *chunk_ends(data)])
                    whole = np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
                    characters = np.concatenate([[0], whole[cuts[1:] - 1]])
                    upto = np.searchsorted(characters, characters + least_chars)
                    upto = upto[upto < len(cuts)]
                    found = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(cuts.tolist(), cuts[upto].tolist())]
                    starts = characters[: len(upto)].tolist()
                    low, high = dict(zip(reversed(found), reversed(starts))), dict(zip(found, starts))
                    rows += [row] * len(found)
                    digests += found
                    for place, more in zip(places, (starts, characters[upto].tolist(), map(low.get, found), map(high.get, found))):
                        place += more
                if len(rows) > 500_000 or row == batch.num_rows - 1:
                    which = pa.array(rows, pa.int64())
                    columns = [batch.column("id").take(which), batch.column("doc").take(which)]
                    columns += [pa.array(np.array(digests, np.uint64).view(np.int64)), *(pa.array(place, pa.int32()) for place in places)]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "doc", "digest", "start", "end", "low", "high"])
                    rows, digests, places = [], [], [[], [], [], []]

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, doc long, digest long, start int, end int, low int, high int")


def join_windows(windows: Iterable[tuple[int, int, bool, int, int, int]], least_chars: int) -> list[tuple[int, int, bool, int]]:
    """Join one document's shared windows to passages: start, end, whether they stay, and another document with all of it.

    A window is given as start, end, whether this document is its first holder, another
    holder, and where the window first and last starts there. Windows are joined if they
    touch and lie equally far apart in the same other document.
    """
    runs: list[list[int]] = []
    latest: dict[tuple[bool, int], list[int]] = {}
    for start, end, first, other, low, high in sorted(windows):
        run = latest.get((first, other))
        # How far the other document's copy may be shifted; a window repeated there leaves a choice.
        least, most = low - start, high - start
        if run and start <= run[1] and max(least, run[4]) <= min(most, run[5]):
            run[1], run[4], run[5] = end, max(least, run[4]), min(most, run[5])
        else:
            run = latest[first, other] = [start, end, first, other, least, most]
            runs.append(run)
    staying = [(start, end) for start, end, first, *_ in runs if first]
    passages, passed = [], 0
    for start, end, first, other, *_ in runs:
        if first:
            passages.append((start, end, True, other))
            continue
        # What other documents rely on stays whole here, and so does a rest too short to be a passage.
        while passed < len(staying) and staying[passed][1] <= start:
            passed += 1
        at = start
        for i in range(passed, len(staying) + 1):
            a, b = staying[i] if i < len(staying) else (end, end)
            a = min(a, end)
            if a - at >= least_chars:
                passages.append((at, a, False, other))
            elif a > at:
                begin = max(start, a - least_chars)
                passages.append((begin, max(a, begin + least_chars), True, other))
            at = max(at, b)
            if at >= end:
                break
    return passages


def shared_passages(docs: DataFrame, *, least_chars: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the passages of at least ``least_chars`` characters that also occur in another document.

    Returns id, start and end (code points from 0, end exclusive), is_first (the passage
    stays here when repeats are removed) and first_id (the document in which it stays: the
    one with the smallest id among its holders). Each passage stands as a whole in one
    other document, and removing all spans that are not first leaves it whole in
    first_id. Where parts of a text are shared with different documents, its passages
    can overlap. Up to a few dozen characters at either end of a shared text lie in
    chunks that reach beyond it and are not part of the passage. Rows equal in id and
    text are one document. Null and empty texts have no passages.
    """
    windows = text_windows(docs, least_chars, id_col, text_col)
    seen = windows.groupBy("digest").agg(F.min("doc").alias("least"), F.max("doc").alias("most"))
    shared = stored(seen.where("least != most").select("digest"), "passages")
    hits = stored(windows.join(shared, "digest"), "passages")
    holder = F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc", "low", "high")
    holders = stored(hits.groupBy("digest").agg(F.min(holder).alias("first"), F.max(holder).alias("last")), "passages")
    first = F.col("first.doc") == F.col("doc")
    other = F.when(first, F.col("last")).otherwise(F.col("first"))
    window = F.struct("start", "end", first.alias("first"), *(other[name].alias(name) for name in ("doc", "low", "high", "id")))
    of_docs = hits.select("id", "doc", "digest", "start", "end").join(holders, "digest").groupBy("doc").agg(F.first("id").alias("id"), F.collect_set(window).alias("windows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, windows in zip(batch.column("id").to_pylist(), batch.column("windows")):
                *columns, ids = (column.to_pylist() for column in windows.values.flatten())
                names = dict(zip(columns[3], ids))
                rows += [(own, start, end, own if stays else names[other], stays) for start, end, stays, other in join_windows(zip(*columns), least_chars)]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [batch.schema.field("id").type, pa.int32(), pa.int32(), batch.schema.field("id").type, pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "start", "end", "first_id", "is_first"])

    kind = dict(hits.dtypes)["id"]
    found = of_docs.select("id", "windows").mapInArrow(run, f"id {kind}, start int, end int, first_id {kind}, is_first boolean")
    return found.withColumnRenamed("id", id_col)
