"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import gc
import random
import re
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa

from logsift.llm import phrases
from logsift.sources.tables import stored


def plain_collocations(docs: list[tuple[str | None, str | None]], least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        count = counts.setdefault(lang if lang is not None else "und", Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", text):
            words = [w for w in re.split(r"[ \t]", piece) if w]
            count.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        total = sum(n for phrase, n in count.items() if len(phrase) == 1)
        found = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        inside = {p[i : i + k] for p, n in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if n >= found[p[i : i + k]]}
        rows = []
        for p, a in found.items():
            if p not in inside:
                cuts = [(1000 * a * total // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_BATCH", 500)
    dice = random.Random(3)
    words = ["the", "Cat", "sat", "é", "É", "on", "a\xa0b", "\x01", "x\x00", "mat,", "end.", "\t", "", "日本", "q\n", "%"]
    docs = [(dice.choice(["en", "d e%", None, "und", "en", "en"]), " ".join(dice.choices(words, range(len(words), 0, -1), k=dice.randint(0, 60)))) for _ in range(400)]
    docs += [("en", None), ("en", ""), ("xx", None), ("en", "one single rare text")] + [("en", "copies of one text; all the same words here")] * 30
    table = spark.createDataFrame([(lang, text, 1, "x") for lang, text in docs], "lang string, text string, n int, key string").repartition(5)
    for most in (7, 2000):
        found = phrases.collocations(table, least=20, most=most)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == plain_collocations(docs, 20, most)


def test_words_are_followed_through_frequent_pairs_only(spark, monkeypatch):
    # Made-up text: the same hundred words in ever new order, and one phrase that returns.
    dice = random.Random(5)
    words = [f"w{i}" for i in range(100)]
    docs = [("en", " ".join(dice.sample(words, 100)) + ". one lasting phrase") for _ in range(60)]
    tables = []
    monkeypatch.setattr(phrases, "stored", lambda df, job: tables.append(stored(df, job)) or tables[-1])
    counted, _ = phrases.count_phrases(spark.createDataFrame(docs, "lang string, text string").coalesce(1), least=50)
    leaves = {r.key: r.n for r in tables[1].collect()}
    assert leaves == {"en one lasting phrase ": 60, "en lasting phrase ": 60}
    assert {r.phrase for r in counted.collect()} == {*words, "one", "lasting", "phrase", "one lasting", "lasting phrase", "one lasting phrase"}


def test_a_task_leaves_no_words_in_memory():
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"], "text": [b"one two", b"eins zwei"]})
    every_word = np.full(phrases._BITS // 8, 255, np.uint8)
    gc.disable()
    try:
        [(row, known)] = phrases._numbered(iter([batch]), every_word)
        left = weakref.ref(known)
        assert [known.words[i][1] for i in row if i] == ["one ", "two ", "eins ", "zwei "]
        del known
        assert left() is None
    finally:
        gc.enable()


def test_no_documents_and_no_phrases(spark):
    table = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert phrases.collocations(table).count() == 0
    assert phrases.collocations(table.where("false")).count() == 0


def test_subtrees_keep_what_other_batches_may_add_to():
    keys = ["en a b ", "en a b c ", "en a b d ", "en a c ", "en b c "]
    counts = dict(phrases._subtree_counts(pa.array(keys), pa.array([1, 2, 3, 1, 4]).to_numpy(), 3, 5))
    assert counts == {"en a b ": 6, "en b c ": 4}
