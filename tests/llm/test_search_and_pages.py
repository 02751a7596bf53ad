"""Vector search against all products, and page texts on made-up pages."""

from __future__ import annotations

import random
import time

import numpy as np

from logsift.llm import page_text, vector_search
from logsift.llm.dom import Page


def test_search_equals_all_products(spark):
    dice = np.random.default_rng(1)
    vectors = [(int(i), [float(x) for x in v], 0) for i, v in enumerate(dice.normal(size=(700, 6)).round(1))]
    vectors += [(700 + i, vectors[3][1], 0) for i in range(150)]
    odd = [(900, None, 0), (950, [1.0, None] * 3, 0), (951, [float("nan")] * 6, 0), (952, [float("inf")] * 6, 0), (None, [1.0] * 6, 0), (953, [], 0)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, rank int")
    found = vector_search.top_products(table).collect()
    points = np.floor(256 * np.array([v for _, v, _ in vectors]))
    want = []
    for q in range(0, len(vectors), 50):
        scores = points @ points[q]
        best = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want


def test_search_over_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [0.5, 0.5]), (1, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.top_products(few).collect()] == [(0, 1, 1, 128 * 256)]
    assert vector_search.top_products(few.where("false")).count() == 0


def test_tree_search_skips_leaves_and_stays_exact():
    dice = np.random.default_rng(2)
    points = np.floor(100 * dice.normal(size=(3000, 3)))
    queries, ids = points[:20], np.arange(3000)
    known = np.full(20, -np.inf)
    scores, found = vector_search.search_tree(ids, points, ids[:20], queries, 5, known)
    for q in range(20):
        products = points @ queries[q]
        best = sorted((i for i in range(3000) if i != q), key=lambda i: (-products[i], i))[:5]
        assert found[q].tolist() == best and scores[q].tolist() == products[best].tolist()
    assert (known == scores[:, -1]).all()


def test_main_text_of_unseen_practice_pages():
    model, dice = page_text.trained_model(), random.Random(77)
    pages = [page_text.practice_page(dice) for _ in range(100)]
    want = ["\n".join(t for _, t in Page(p).blocks if "zz" not in t) for p in pages]
    assert np.mean([a == b for a, b in zip(page_text.main_texts(pages, model), want)]) > 0.95


def test_pages_with_odd_markup(spark):
    page = (
        "<html><head><title>no</title></head><body><nav><a href=/>Home</a></nav><div class=cookie-notice>We use cookies</div>"
        "<article><h1>Title &amp; more</h1><p>First   paragraph<br>goes on, with a few more words<p>Second &lt;one&gt; here<script>var x='</p>'</script>"
        "</article><section id=comments><p>Nice one</p></section><footer>&copy; us</footer>"
    )
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", None), (4, "u", "<", "x"), (4, "u", "<div>" * 5000 + "deep", "x"), (None, "u", page, "x")]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    text = "Title & more\nFirst paragraph goes on, with a few more words\nSecond <one> here"
    assert [r.text for r in found if r.url and r.page_id in (1, None)] == [text, text]
    assert [(r.text, r.n_chars) for r in found if r.page_id in (2, 3)] == [("", 0), ("", 0)]
    assert len(found) == len(rows)


def test_text_after_unclosed_hidden_elements_is_kept():
    shown = lambda html: [text for _, text in Page(html).blocks]
    for start in ("<body><p>", "<p>", "<div>", "<img src=x>", ""):
        assert shown(f"<html><head><meta charset=utf-8><title>T</title>\n<script>x</script>{start}Text</p><p>More") == ["Text", "More"]
    assert shown("<head><noscript><img src=x></noscript><title>T</title></head><body>Text") == ["Text"]
    assert shown("<head><noscript><p>No</noscript><title>T</title><body>Text") == ["Text"]
    assert shown("<body><div><noscript><p>No<div>No</noscript>Text<p>More</div>") == ["Text", "More"]


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='application/x-tex'>a = 2</annotation></semantics></math>"
    words = "so that the sum of all the parts is known " * 5
    page = f"<html><body><nav><a href=/>Home</a></nav><article><p>Let {formula} hold, {words}</p><p>{words}</p></article></body></html>"
    assert page_text.main_texts([page], page_text.trained_model()) == [f"Let a=2 hold, {words.strip()}\n{words.strip()}"]


def test_names_of_a_whole_page_do_not_hide_its_article():
    words = "so that the sum of all the parts is known " * 5
    parts = f"<nav><ul><li><a href=/>Home</a></li></ul></nav><article><header><h1>The title</h1></header><p>{words}</p><p>{words}</p></article><footer>&copy; us</footer>"
    pages = [f"<html><body class='has-sidebar'>{parts}</body></html>", f"<html><body><form id=form1>{parts}</form></body></html>", f"<body id=nav><div class=sidebar-left>{parts}</div>"]
    assert page_text.main_texts(pages, page_text.trained_model()) == [f"The title\n{words.strip()}\n{words.strip()}"] * 3


def test_many_unclosed_tags_take_linear_time():
    start = time.process_time()
    assert [text for _, text in Page("<div><span>x" * 50_000).blocks] == ["x"] * 50_000
    assert time.process_time() - start < 10
