"""Token files: exact round trips against the tokenizer library, and searches against plain lists."""

from __future__ import annotations

import os
import random
import uuid

import numpy as np
import pytest
from tokenizers import Tokenizer

from logsift.llm import token_files
from logsift.llm.byte_ids import ByteIds
from logsift.llm.wavelet import WaveletMatrix, bit_planes
from logsift.session import work_dir

PARTS = [
    " ", "  ", "\n", "\t", "a", "word", "b'", "'s", "don't", "É", "日本", "1", ".", "!?", "\x1c", "\x85", "\xa0", " ", "​",
    "᠎", "　", "<|endoftext|>", "\v", "\r", "﻿", "\x00", "𝄞", "İ", " and more,", " words.",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_library(tokenizer_file):
    library, own, dice = Tokenizer.from_file(tokenizer_file), ByteIds(tokenizer_file, max_chars=2000), random.Random(5)
    for _ in range(20_000):
        text = "".join(dice.choices(PARTS, k=dice.randint(0, 9)))
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.ids(text), "<u4").tolist() == want, repr(text)
    assert own.ids(None) == b""


def test_a_word_is_remembered_once(tokenizer_file):
    # Made-up words for the test; more than one sign behind a word is still cut off.
    library, own = Tokenizer.from_file(tokenizer_file), ByteIds(tokenizer_file)
    text = "Start alpha bèta gamma*** alpha gamma &\nalpha bèta,$$ end's"
    assert np.frombuffer(own.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    known = own._words.chars
    own.ids("Start delta delta epsilon gamma")
    assert own._words.chars - known == len("delta" + "epsilon")


@pytest.mark.parametrize(("size", "bits"), [(0, 4), (1, 3), (64, 1), (1000, 5), (777, 17)])
def test_wavelet_matrix_answers_like_a_list(size, bits):
    ids = np.random.default_rng(size).integers(0, 2**bits, size).astype(np.uint32)
    matrix = WaveletMatrix(bit_planes(ids, bits), size)
    assert matrix.ids().tolist() == ids.tolist() == [matrix.at(i) for i in range(size)]
    for token in {*ids[:10].tolist(), 0, 2**bits}:
        assert matrix.places(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, size // 3, size // 2) == np.count_nonzero(ids[size // 3 : size // 2] == token)


def test_documents_come_back_in_order(spark, tokenizer_file):
    dice = random.Random(7)
    texts = [None, "", "a b c " * 5000] + [" ".join(dice.choices(PARTS, k=30)) for _ in range(200)]
    rows = [(7 * i, text, i, "x") for i, text in enumerate(texts)] + [(14, "again", 1, "x"), (14, "again", 1, "x"), (None, "no id", 1, "x"), (2**60 + 1, "large", 1, "x")]
    path = work_dir(spark, f"tokens-{uuid.uuid4().hex}")
    table = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(4)
    token_files.write_tokens(table, path, matrix_ids=1000)

    library = Tokenizer.from_file(tokenizer_file)
    want = {}
    for key, text, *_ in rows:
        want.setdefault(key, []).append([*library.encode(text or "", add_special_tokens=False).ids, 0])
    found = token_files.read_tokens(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x or 0))
    start = 0
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start and row.n_tokens == len(ids)
        want[row.doc_id].remove(ids)
        start += len(ids)

    token = library.encode(" and", add_special_tokens=False).ids[0]
    places = sorted((r.doc_id, r.place) for r in token_files.find_token(spark, path, token).collect() if r.doc_id not in (None, 14))
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4") for r in found}
    assert places == sorted((k, int(i)) for k, v in ids.items() if k not in (None, 14) for i in np.flatnonzero(v == token))


def test_no_documents(spark):
    path = work_dir(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_files.read_tokens(spark, path).count() == 0
