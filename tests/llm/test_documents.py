"""Corpus operators on small made-up documents, against plain Python and the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from logsift.llm import language, mixing, packing, passages, quality, secrets, simhash, token_counts
from logsift.llm.columns import let
from logsift.llm.word_ids import WordIds

SCHEMA = "doc_id long, text string, lang string, source string, id string, size int, row string"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
SHARED = " ".join(f"passage{i}" for i in range(60))
# Made-up texts; passwords and keys among them are invented for the test.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h " * 4, LONG, LONG + " end", "x" * 30_000,
    "password=secret=abcdefgh token: a password: longvalue1 secret=token:abcdefgh AKIA" + "A" * 16 + " " + "ab" * 12,
    "é𝄞 API_KEY = 'zzzzzz' apikey=deadbeef", "same line\nsame line\n\nother\nsame line", "it's 's don't <|endoftext|> 日本語 １２ ½",
    f"First text of its own. {SHARED} And its end.", f"Quite another beginning here, longer too! {SHARED} Other end.",
    "the cat sat on the mat and looked at the moon over the hill by the sea",
    "the cat sat on the mat and looked at the moon over the hill by the sea",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}" if i % 4 else None, "x", 1, "y") for i, t in enumerate(TEXTS)]
    rows += [rows[14], (None, "no id", None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def ordered(rows):
    return sorted(map(str, rows))


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_the_library(docs, texts):
    library = tokenizer("byte_bpe_50k.json")
    want = [(i, len(t.encode()), n := len(library.encode(t, add_special_tokens=False)), n > 1024) for i, t in texts]
    assert ordered(map(tuple, token_counts.count_tokens(docs).collect())) == ordered(want)


def test_packing_keeps_every_token_once(docs, texts):
    library = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs).collect()
    want = []
    for i, text in texts:
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        want += [(i, s // 4096, s, len(p := ids[s : s + 4096]), zlib.crc32(p.tobytes())) for s in range(0, len(ids), 4096)]
    assert ordered(tuple(r)[:5] for r in rows) == ordered(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) == -(-sum(r.length for r in rows) // 4096)


def test_packing_keeps_large_ids_beside_a_null_one(spark):
    ids = [2**60 + i for i in range(1, 6)] + [None]
    table = spark.createDataFrame([(i, "some text") for i in ids], "doc_id long, text string")
    assert Counter(r.doc_id for r in packing.pack_documents(table).collect()) == Counter(ids)


def test_word_ids_equal_the_library_for_every_latin_letter():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    words = [form.format(chr(c)) for c in range(0xA1, 0x250) for form in ("{}", "{}stanbul", "D{}YARBAKIR,", "a{}")]
    for word, ids in zip(words, WordIds(file).ids(words)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_local_search_empties_bins_that_best_fit_leaves():
    # Best fit needs four bins here: 6+3, 5+4, 5+... ; exchanges reach the three that the total allows.
    lengths = [6, 5, 5, 4, 3, 3, 2, 2]
    bins = packing.pack(lengths, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(8))
    assert all(sum(lengths[i] for i in b) <= 10 for b in bins)


def word_windows(words):
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    return len({i + k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(8)})


def test_quality_measures_equal_plain_python(docs, texts):
    want = []
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = word_windows(words)
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want.append((i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed))
    rows = quality.rate_documents(docs).collect()
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    assert ordered(got) == ordered(want)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert ordered(r.doc_id for r in kept.collect()) == ordered(r.doc_id for r in rows if r.kept)


def test_repeated_words_of_texts_with_more_places_than_bits(spark, monkeypatch):
    monkeypatch.setattr(quality, "_PLACE_BITS", 5)
    words = [f"w{i}" for i in [*range(30), *range(5, 20), *range(40, 70), *range(3), *range(45, 60)]]
    rows = spark.createDataFrame([(words,), (words[:32],), (words[:20] + words[5:17],)], "words array<string>")
    found = rows.select(quality.repeated_words(rows.words)).collect()
    assert [r[0] for r in found] == [word_windows(r.words) for r in rows.collect()]


def plain_secrets(text):
    kinds = [
        (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "assign"),
        (r"AKIA[A-Z0-9]+", 0, 20, "access"),
        (r"[0-9a-f]+", 0, 24, "hex"),
    ]
    found = [(m.start(), k, m.end(), name) for k, (p, g, n, name) in enumerate(kinds) for m in re.finditer(p, text) if len(m[g]) >= n]
    return ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(found))


def test_secrets_equal_plain_regular_expressions(docs, texts):
    rows = secrets.list_secrets(docs).collect()
    assert ordered((r.doc_id, r.spans) for r in rows) == ordered((i, plain_secrets(t)) for i, t in texts)
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[9] == "é𝄞 [secret]' [secret]" and masked[3] == "one" and masked[0] is None


def test_thousands_of_secrets_in_one_text(spark):
    """A made-up list of checksums, with a key inside every tenth value."""
    lines = [f"{hashlib.sha256(str(i).encode()).hexdigest()} é{i}" + f" token=AKIA{'A' * 16}{i}x" * (i % 10 == 0) for i in range(3000)]
    text = "\n".join(lines)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert secrets.list_secrets(docs).first().spans == plain_secrets(text)
    expected = "\n".join(f"[secret] é{i}" + " [secret]" * (i % 10 == 0) for i in range(3000))
    assert secrets.mask_secrets(docs).first().text == expected


def test_trigram_queries_follow_from_patterns():
    assert secrets.trigram_query("AKIA[A-Z0-9]{16,}") == [[["aki", "kia"]]]
    assert secrets.trigram_query("ab(c|de)?[0-9]+xyz") == [[["xyz"]]]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    parts = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, texts):
    prints = [plain_fingerprint(t) for _, t in texts]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    ids = lambda g: [i for (i, _), h in zip(texts, group) if h == g and i is not None]
    want = [(i, f"{p:016x}", min(ids(g), default=None)) for (i, _), p, g in zip(texts, prints, group)]
    rows = simhash.near_duplicates(docs).collect()
    assert ordered((r.doc_id, r.fingerprint, r.component_id) for r in rows) == ordered(want)
    assert simhash.drop_near_duplicates(docs).count() == len(set(group))


def test_long_posting_lists_are_split_without_losing_links(spark):
    # One dense cluster: every number of 12 bits, spread over the fingerprint's bytes.
    spread = [sum((n >> b & 1) << 5 * b for b in range(12)) for n in range(4096)]
    prints = spark.createDataFrame([(p,) for p in [*spread, 0x7FFF << 45]], "print long")
    links = simhash.near_links(prints)
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert len(roots) == 4095 and set(roots.values()) == {0}
    assert links.count() < 40 * 4096


def test_shared_passages_are_found_at_any_place(docs):
    rows = {r.doc_id: r for r in passages.shared_passages(docs.where("doc_id in (3, 4, 12, 13)")).collect()}
    assert rows.keys() == {12, 13}
    for i, r in rows.items():
        assert r.end - r.start > 0.8 * len(SHARED) and TEXTS[i][r.start : r.end] in SHARED + TEXTS[i]
        assert (r.first_id, r.is_first) == (12, i == 12)


def test_removing_repeated_passages_leaves_one_copy_whole(spark):
    prose = lambda seed, n=80: " ".join(np.random.default_rng(seed).choice([f"{a}{b}" for a in "bdfgklm" for b in ("ar", "ello", "in", "ost")], n))
    passage, left, right = prose(1), prose(2, 12), prose(3, 12)
    texts = {
        # Short pieces of the passage stand in a document with a smaller id.
        0: " ".join(f"{prose(20 + k, 9)} {passage[k : k + 60]}" for k in range(0, 360, 60)),
        1: f"{prose(4)} {passage} {prose(5)}", 2: f"{prose(6)} {passage} {prose(7)}",
        # Pieces too short for a passage, side by side in one document and apart in others.
        3: f"{prose(8)} {left} {right} {prose(9)}", 4: f"{prose(10)} {left} {prose(11)}", 5: f"{prose(12)} {right} {prose(13)}",
        # The middle of a longer passage has an earlier holder.
        6: f"{prose(14)} {prose(16, 150)[250:550]} {prose(15)}", 7: f"{prose(17)} {prose(16, 150)}", 8: f"{prose(16, 150)} {prose(18)}",
    }
    rows = passages.shared_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows} == {1, 2, 6, 7, 8}
    assert {(r.doc_id, r.first_id, r.is_first) for r in rows if r.doc_id < 3} == {(1, 1, True), (2, 1, False)}
    left_over = {i: list(t) for i, t in texts.items()}
    for r in rows:
        found = texts[r.doc_id][r.start : r.end]
        assert len(found) >= 100 and any(found in t for i, t in texts.items() if i != r.doc_id)
        if not r.is_first:
            left_over[r.doc_id][r.start : r.end] = "\0" * len(found)
    for r in rows:
        assert r.is_first or texts[r.doc_id][r.start : r.end] in "".join(left_over[r.first_id])


def test_mixture_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", "c", None][i % 4]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_amounts(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for (i, text, source), r in zip(rows, sorted(found, key=lambda r: r.doc_id)):
        assert r.size == text.count("w") and r.taken in (0, r.size, 2 * r.size)
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    # Weights 5, 2, 1, 5; a and the null source stop at twice their size.
    assert target["a"] == 2 * sizes["a"] and target[None] == 2 * sizes[None]
    rest = 1.5 * sum(sizes.values()) - target["a"] - target[None]
    assert target["b"] == pytest.approx(rest * 2 / 3) and target["c"] == pytest.approx(rest / 3)
    assert all(abs(taken[s] - target[s]) <= 4 for s in target)
    assert found == mixing.mix_amounts(docs).collect()
    assert mixing.mix_documents(docs).count() == sum(r.taken // r.size for r in found)


def test_languages_of_held_out_documents(spark):
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghiab"}
    dice = np.random.default_rng(3)
    text = lambda kind: " ".join("".join(dice.choice(list(letters[kind]), 5)) for _ in range(20))
    rows = [(i, text(kind := list(letters)[i % 3]), kind) for i in range(600)] + [(600, None, "aa"), (601, "12 !", "aa"), (602, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i in found)
    tested = [i for i in range(600) if found[i].held_out]
    assert np.mean([found[i].lang_pred == rows[i][2] for i in tested]) > 0.95
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (600, 601, 602))


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    for run in (
        token_counts.count_tokens, packing.pack_documents, quality.rate_documents, quality.keep_good_documents, secrets.list_secrets,
        secrets.mask_secrets, simhash.near_duplicates, simhash.drop_near_duplicates, passages.shared_passages, mixing.mix_amounts,
        mixing.mix_documents, language.identify_languages,
    ):
        assert run(none).count() == 0, run.__name__


def test_odd_rows_pass_every_operator(docs):
    count = docs.count()
    assert language.identify_languages(docs).count() == mixing.mix_amounts(docs).count() == count
    assert set(mixing.mix_documents(docs).columns) == set(docs.columns)


def test_let_evaluates_to_its_body(spark):
    from pyspark.sql import functions as F

    assert spark.range(3).select(let(F.col("id") + 1, lambda x: x * x).alias("v")).collect()[2].v == 9
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
