"""Packing tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.word_ids import word_ids
from logsift.sources.tables import stored

#: Documents tokenized at once.
_BATCH = 256


def token_pieces(
    docs: DataFrame, tokenizer_file: str, *, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize documents, each closed by ``end_id``, and cut those above ``capacity`` tokens into pieces.

    Returns one row per piece: id, piece (from 0), start (tokens of the document before
    it), length and ids_crc32 (checksum of its ids as little-endian 32-bit numbers).
    A null text counts as empty: one piece that holds ``end_id`` alone.
    """
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, _BATCH):
                part = batch.slice(first, _BATCH)
                rows: list[tuple[int, int, int, int, int]] = []
                for i, ids in enumerate(words.ids(part.column("text").to_pylist())):
                    ids += end
                    for start in range(0, len(ids), step):
                        piece = ids[start : start + step]
                        rows.append((i, start // step, start // 4, len(piece) // 4, zlib.crc32(piece)))
                which, *numbers = (pa.array(x, pa.int64()) for x in zip(*rows))
                numbers[0] = numbers[0].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(which), *numbers], ["id", "piece", "start", "length", "ids_crc32"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, piece int, start long, length long, ids_crc32 long")


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths`` (falling), each put where it leaves the least room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for i, length in enumerate(lengths):
        k = bisect_left(room, (length, -1))
        if k < len(room):
            left, b = room.pop(k)
        else:
            left, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        if left > length:
            insort(room, (left - length, b))
    return bins


def _best_exchange(giver: dict[int, int], taker: dict[int, int], room: int) -> tuple[int, tuple[int, ...], int]:
    """What fills the taker most: (tokens gained, lengths given, length taken back or 0).

    Tries to give one or two documents for none or one. ``giver`` and ``taker`` map
    each length in a bin to a document of that length.
    """
    best: tuple[int, tuple[int, ...], int] = (0, (), 0)
    own = sorted(giver)
    for back in (0, *taker):
        most = room + back
        k = bisect_right(own, most)
        if k and own[k - 1] - back > best[0]:
            best = (own[k - 1] - back, (own[k - 1],), back)
        for one in own[:k]:
            j = bisect_right(own, most - one)
            while j and own[j - 1] == one:
                j -= 1
            if j and one + own[j - 1] - back > best[0]:
                best = (one + own[j - 1] - back, (one, own[j - 1]), back)
        if best[0] == room:
            break
    return best


def pack(lengths: list[int], capacity: int, tries: int = 32) -> list[list[int]]:
    """Spread documents over bins of ``capacity`` tokens; returns the positions in each bin.

    Starts from a best-fit packing. Then the emptiest bins, ``tries`` of them, give
    documents to fuller ones: one is moved, or one or two are exchanged for one, if
    that fills the fuller bin further. Each step raises the sum of squared fills, so
    the search ends; emptied bins are dropped. It stops early at the fewest bins
    that the total allows.
    """
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    bins = _best_fit([lengths[i] for i in order], capacity)
    bins = [[order[i] for i in b] for b in bins]
    fewest = -(-sum(lengths) // capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    count, changed = len(bins), True
    while count > fewest and changed:
        changed = False
        under = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: fill[b])
        for source in under[:tries]:
            for target in reversed(under):
                if fill[target] < fill[source] or target == source or not 0 < fill[target] < capacity:
                    continue
                giver, taker = {lengths[i]: i for i in bins[source]}, {lengths[i]: i for i in bins[target]}
                gain, given, back = _best_exchange(giver, taker, capacity - fill[target])
                if not gain:
                    continue
                changed = True
                for length in given:
                    bins[source].remove(giver[length])
                    bins[target].append(giver[length])
                if back:
                    bins[target].remove(taker[back])
                    bins[source].append(taker[back])
                fill[target] += gain
                fill[source] -= gain
                if not bins[source]:
                    count -= 1
                    break
            if count == fewest:
                break
    return [b for b in bins if b]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = 4096,
    end_id: int = 1,
    shard_pieces: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns ``token_pieces`` with sequence_id (any number) and offset (the piece's
    place in its sequence, without gaps from 0). Pieces are dealt evenly into shards
    of up to ``shard_pieces``, each packed by ``pack`` in one task, so the work
    spreads and a shard wastes less than one sequence in thousands. Repeated rows are
    packed as often as they occur. The default tokenizer is word_bpe_49k.json in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(docs, tokenizer_file, capacity=capacity, end_id=end_id, id_col=id_col, text_col=text_col), "packing")
    shards = max(1, -(-pieces.count() // shard_pieces))

    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "descending") for name in ("length", "ids_crc32", "id", "piece")])
        lengths = shard["length"].to_pylist()
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        first = shard["shard"][0].as_py() * 2**32
        for b, members in enumerate(pack(lengths, capacity)):
            at = 0
            for i in members:
                sequence[i], offset[i] = first + b, at
                at += lengths[i]
        placed = shard.drop_columns(["shard"]).append_column("sequence_id", pa.array(sequence, pa.int64()))
        return placed.append_column("offset", pa.array(offset, pa.int64()))

    columns = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    dealt = pieces.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)))
    packed = dealt.groupBy("shard").applyInArrow(run, f"{columns}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
