"""Phrases whose words stand together far more often than chance would have it."""

from __future__ import annotations

import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.sources.tables import stored

#: Lower-cases A-Z and turns the signs that end a piece into full stops.
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
#: Bits of the maps of frequent words and pairs, words taken at once, and words remembered.
_BITS, _BATCH, _MEMORY = 2**26, 1_000_000, 500_000
#: Slots in which pairs of words are counted, a multiple of the bits.
_PAIRS = 2**40
_COUNTED = "key string, n long"


def _tokens(text: bytes | None) -> list[bytes]:
    """The words of a text in order, with a full stop between pieces."""
    return (text or b"").translate(_LOWER).replace(b".", b" . ").split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter[bytes]] = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            counts[quote(lang, safe="")].update(_tokens(text))
        found = [(f"{lang} {word.decode()} ", n) for lang, of in counts.items() for word, n in of.items() if word != b"."]
        keys, numbers = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(numbers, pa.int64())], ["key", "n"])


def _bitmap(slots: DataFrame) -> np.ndarray:
    """A map of fixed size that has a bit set for each ``slot``; other slots rarely meet a set bit."""
    slot = F.col("slot") % _BITS + 1
    buckets = slots.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    size = 2**15
    bits = np.zeros(_BITS // 8, np.uint8)
    for row in buckets.collect():
        bits[(row["bucket"] - 1) * size // 8 :][: size // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


class _Vocabulary:
    """The frequent words met so far: language and text by number, and a checksum of both."""

    def __init__(self) -> None:
        self.words: list[tuple[str, str]] = [("", "")]
        self.sums = array("Q", [0])


class _Numbers(dict[bytes, int]):
    """Numbers for the frequent words of a language, shared with other languages' words; 0 for all others.

    The vocabulary holds no reference back, so that a task's words leave memory when it ends.
    """

    def __init__(self, lang: str, known: _Vocabulary, frequent: np.ndarray) -> None:
        super().__init__({b".": 0})
        self._lang, self._known, self._frequent = lang, known, frequent

    def __missing__(self, word: bytes) -> int:
        text = word.decode() + " "
        checksum = zlib.crc32(f"{self._lang} {text}".encode())
        slot = checksum % _BITS
        number = 0
        if self._frequent[slot >> 3] >> (slot & 7) & 1:
            number = len(self._known.words)
            self._known.words.append((f"{self._lang} ", text))
            self._known.sums.append(checksum)
        self[word] = number
        return number


def _numbered(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[tuple[np.ndarray, _Vocabulary]]:
    """The numbers of all words in order, many texts at once, with a 0 between texts and at the end."""
    known, held = _Vocabulary(), []
    numbers: dict[str, _Numbers] = {}
    for lang, text in chain.from_iterable(zip(b.column("lang").to_pylist(), b.column("text").to_pylist()) for b in batches):
        if lang not in numbers:
            numbers[lang] = _Numbers(quote(lang, safe=""), known, frequent)
        held += map(numbers[lang].__getitem__, _tokens(text))
        held.append(0)
        if len(held) >= _BATCH:
            yield np.array(held, np.int32), known
            held = []
            if sum(map(len, numbers.values())) > _MEMORY:
                known, numbers = _Vocabulary(), {}
    yield np.array([*held, 0], np.int32), known


def _pairs(row: np.ndarray, known: _Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word and the next are both frequent, and a slot for the two."""
    sums = np.array(known.sums, np.uint64)[row]
    return (row[:-1] > 0) & (row[1:] > 0), ((sums[:-1] * np.uint64(2654435761) + sums[1:]) % np.uint64(_PAIRS)).astype(np.int64)


def _suffixes(row: np.ndarray, known: _Vocabulary, depth: int, frequent: np.ndarray) -> pa.RecordBatch:
    """The distinct runs of two to ``depth`` words, each a frequent pair with the next, that start at each word, with their counts."""
    row = np.append(row, np.zeros(depth, np.int32))
    linked, slots = _pairs(row, known)
    slots %= _BITS
    linked &= (frequent[slots >> 3] >> (slots & 7) & 1).astype(bool)
    starts = np.flatnonzero(linked[: len(row) - depth])
    alive, columns = np.ones(len(starts), bool), [row[starts]]
    for k in range(1, depth):
        alive &= linked[starts + k - 1]
        columns.append(np.where(alive, row[starts + k], 0))
    names = [str(k) for k in range(depth)]
    runs = pa.table(columns, names).group_by(names, use_threads=False).aggregate([([], "count_all")])
    langs, words = (pa.array(x) for x in zip(*known.words))
    parts = [langs.take(runs["0"].combine_chunks()), *(words.take(runs[name].combine_chunks()) for name in names)]
    return pa.RecordBatch.from_arrays([pc.binary_join_element_wise(*parts, ""), runs["count_all"].combine_chunks()], ["key", "n"])


def _subtree_counts(keys: pa.Array, counts: np.ndarray, depth: int, least: int) -> Iterator[tuple[str, int]]:
    """The nodes of the suffix tree below sorted suffixes: each run of 2 to ``depth`` words with the sum of its leaves.

    Nodes below ``least`` are left out, unless suffixes before or after the given ones could add to them.
    """
    split = pc.split_pattern(keys, " ")
    lengths = np.diff(split.offsets.to_numpy())
    codes = np.full((len(keys), max(depth + 2, lengths.max())), -1)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = split.flatten().dictionary_encode().indices.to_numpy()
    other = np.logical_or.accumulate(codes[1:] != codes[:-1], axis=1)
    for k in range(2, depth + 1):
        starts = np.append(0, np.flatnonzero(other[:, k]) + 1)
        totals = np.add.reduceat(counts, starts)
        edge = (starts == 0) | (starts == starts[-1])
        for i in np.flatnonzero((lengths[starts] > k + 1) & (edge | (totals >= least))):
            yield " ".join(split[starts[i]].as_py()[: k + 1]) + " ", int(totals[i])


def count_phrases(
    docs: DataFrame, *, longest: int = 5, least: int = 100, group_suffixes: int = 1_000_000, lang_col: str = "lang", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Count all runs of up to ``longest`` words that occur at least ``least`` times in a language.

    Returns (lang, phrase, n) and the number of all words (lang, words). A null
    language is ``und``. The work follows the suffix tree of each language, cut off at
    ``longest`` words: first single words are counted, then pairs of frequent words, by
    checksum. Then every place in a text gives the suffix that starts there, up to the
    first pair that is too rare for any phrase. Pairs that share a checksum may let a
    suffix run on, which changes no count.
    Sorted ranges of prefixes, each with about ``group_suffixes`` different suffixes, go
    to one task each, which builds its part of the tree alone and sums up its leaves.
    """
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    words = stored(rows.mapInArrow(_count_words, _COUNTED).groupBy("key").agg(F.sum("n").alias("n")), "phrases")
    frequent = _bitmap(words.where(F.col("n") >= least).select(F.crc32(F.col("key").cast("binary")).alias("slot")))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, known in _numbered(batches, frequent):
            both, slots = _pairs(row, known)
            found = np.unique(slots[both], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["slot", "n"])

    pair_counts = rows.mapInArrow(pairs, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    frequent_pairs = _bitmap(pair_counts.where(F.col("n") >= least))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, known in _numbered(batches, frequent):
            yield _suffixes(row, known, longest, frequent_pairs)

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _subtree_counts(batch.column("key"), batch.column("n").to_numpy(), longest, least)
                keys, numbers = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(numbers, pa.int64())], ["key", "n"])

    leaves = stored(rows.mapInArrow(suffixes, _COUNTED), "phrases")
    groups = max(1, -(-leaves.count() // group_suffixes))
    trees = leaves.repartitionByRange(groups, "key").sortWithinPartitions("key").mapInArrow(subtrees, _COUNTED)
    counted = words.unionByName(trees.groupBy("key").agg(F.sum("n").alias("n"))).where(F.col("n") >= least)
    lang = F.url_decode(F.substring_index("key", " ", 1)).alias("lang")
    phrase = F.rtrim(F.expr("substring(key, locate(' ', key) + 1)")).alias("phrase")
    totals = words.groupBy(lang).agg(F.sum("n").alias("words"))
    return stored(counted.select(lang, phrase, "n"), "phrases"), stored(totals, "phrases")


def collocations(docs: DataFrame, *, most: int = 2000, longest: int = 5, least: int = 100, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``most`` phrases of each language that stand out most from the words they are made of.

    A phrase of two to ``longest`` words that occurs a times is cut in two where this
    scores lowest: floor(1000 * a * n / (l * r)), with l and r the occurrences of its
    parts and n all words of the language. A phrase that never occurs outside a longer
    one is left out. Returns lang, rank, phrase, a, l, r, n and score. Null texts hold
    no words; repeated rows count each time.
    """
    counted, totals = count_phrases(docs, longest=longest, least=least, lang_col=lang_col, text_col=text_col)
    words = F.split("phrase", " ")
    phrases = counted.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(first: int, last: int) -> Column:
        return F.expr(f"array_join(slice(words, {1 + first}, size(words) - {first + last}), ' ')")

    inside = phrases.where(F.size("words") > 2).select("lang", F.col("a").alias("around"), F.explode(F.array(part(0, 1), part(1, 0))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = phrases.join(inside, ["lang", "phrase"], "left").where(F.col("around").isNull() | (F.col("around") < F.col("a")))

    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r", "words")}
    cuts = cuts.join(totals, "lang").select("*", (exact["a"] * exact["words"] * 1000).alias("above"), (exact["l"] * exact["r"]).alias("below"))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(lowest.alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # Each of many parts of a language gives its own best first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
