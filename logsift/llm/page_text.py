"""The main text of web pages."""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.boosting import BoostedTrees
from logsift.llm.dom import Page

#: Ways in which sites mark up the main text, and what surrounds it or sits inside it. {} holds the content.
_MAIN = [
    "<article>{}</article>", "<main>{}</main>", '<main><article class="post">{}</article></main>', '<div class="content">{}</div>',
    '<div id="main"><div class="entry">{}</div></div>', '<div role="main">{}</div>', '<div class="story"><section>{}</section></div>',
    '<section itemprop="articleBody">{}</section>', "<div>{}</div>",
]
_AROUND = [
    "<nav><ul>{links}</ul></nav>", '<ul class="menu">{links}</ul>', "<header><h1>{short}</h1>{links}</header>", '<div class="header">{short}</div>',
    "<footer>&copy; {short}</footer>", '<div id="footer"><p>{short}</p></div>', "<aside><h2>{short}</h2><p>{text}</p></aside>",
    '<div class="sidebar"><ul>{links}</ul><p>{text}</p></div>', '<div class="ad">{short}</div>', '<div class="advert"><p>{text}</p></div>',
    '<div class="cookie-notice"><p>{text}</p></div>', '<div class="notice">{short}</div>', '<form><p>{short}</p><input></form>',
    '<section id="comments"><h2>{short}</h2><div class="comment"><p>{text}</p></div><div class="comment"><p>{text}</p></div></section>',
    '<div class="related"><h3>{short}</h3><ul>{links}</ul></div>', '<div class="newsletter"><p>{text}</p></div>', "<div><ul>{links}</ul></div>",
]
_CONTENT = ["<p>{text}</p>"] * 5 + [
    "<h1>{short}</h1>", "<h2>{short}</h2>", "<p><b>{short}</b></p>", "<ul><li>{short}</li><li>{text}</li></ul>", "<blockquote><p>{text}</p></blockquote>",
    "<header><h1>{short}</h1></header>", "<div><p>{text}</p></div>", '<p>{text} <a href="/">{word}</a> {text}</p>', "<p>{word}</p>", "<table><tr><td>{short}</td><td>{word}</td></tr></table>",
]
#: What holds a whole page. Names here may speak of a part that the page has.
_PAGES = ["<body>{}</body>"] * 4 + [
    '<body><div class="page">{}</div></body>', '<body class="has-sidebar">{}</body>', '<body class="single-post widget-area">{}</body>',
    '<body><form method="post" id="form1">{}</form></body>',
]
#: Pages judged at once.
_BATCH = 64
#: Marks the words of boilerplate in practice pages.
_SIDE_MARK = "zz"


def _fill(template: str, dice: random.Random, mark: str = "") -> str:
    text = lambda low, high: " ".join(mark + "x" * dice.randint(1, 9) for _ in range(dice.randint(low, high)))
    while "{" in template:
        for name, low, high in (("text", 15, 150), ("short", 2, 12), ("word", 1, 1)):
            template = template.replace(f"{{{name}}}", text(low, high), 1)
        template = template.replace("{links}", "".join(f'<li><a href="/">{text(1, 3)}</a></li>' for _ in range(dice.randint(2, 9))), 1)
    return template


def practice_page(dice: random.Random) -> str:
    """A page put together from common markup, with its boilerplate words marked."""
    side = lambda most: "".join(_fill(dice.choice(_AROUND), dice, _SIDE_MARK) for _ in range(dice.randint(0, most)))
    content = [_fill(dice.choice(_CONTENT), dice) for _ in range(dice.randint(1, 15))]
    if dice.random() < 0.3:
        content.insert(dice.randint(0, len(content)), side(1))
    main = dice.choice(_MAIN).replace("{}", "".join(content))
    body = side(4) + main + side(4)
    return f"<html>{dice.choice(_PAGES).replace('{}', body)}</html>"


@lru_cache(maxsize=1)
def trained_model(pages: int = 400) -> BoostedTrees:
    """Trees that tell elements holding main text from boilerplate, trained on practice pages."""
    dice, rows, labels = random.Random(5), [], []
    for _ in range(pages):
        page = Page(practice_page(dice))
        main, side = np.zeros(len(page.tags)), np.zeros(len(page.tags))
        for element, text in page.blocks:
            (side if _SIDE_MARK in text else main)[element] += 1
        for e in range(len(main) - 1, 0, -1):
            main[page.parents[e]] += main[e]
            side[page.parents[e]] += side[e]
        holds_text = main + side > 0
        rows.append(page.features()[holds_text])
        labels.append(main[holds_text] > 0)
    return BoostedTrees().fit(np.vstack(rows), np.concatenate(labels).astype(float))


def main_texts(htmls: list[str | None], model: BoostedTrees) -> list[str]:
    """The blocks of main text of each page, one per line; empty if there are none."""
    pages = [Page(html or "") for html in htmls]
    if not pages:
        return []
    gains = np.split(model.log_odds(np.vstack([p.features() for p in pages])), np.cumsum([len(p.tags) for p in pages])[:-1])
    kept = [page.best_parts(gain) for page, gain in zip(pages, gains)]
    return ["\n".join(text for element, text in page.blocks if keep[element]) for page, keep in zip(pages, kept)]


def extract_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: id, url, text and n_chars (its code points).

    Leaves out menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments. Boosted trees judge every element by its subtree,
    place, siblings and telling names; of all choices that keep no element without
    the one around it, the likeliest is taken. White space in a block becomes one
    space. A null or empty page has an empty text.
    """
    model = trained_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _BATCH):
                part = batch.slice(first, _BATCH)
                texts = pa.array(main_texts(part.column("html").to_pylist(), model), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), texts], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kinds = dict(rows.dtypes)
    found = rows.mapInArrow(run, f"id {kinds['id']}, url {kinds['url']}, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))
