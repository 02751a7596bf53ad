"""Pages as trees of elements, with what a classifier looks at."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text. Annotations repeat a formula in another notation.
_HIDDEN = frozenset("script style noscript template head title svg annotation annotation-xml iframe object select option textarea button".split())
#: Elements that can stand in a head; any other one ends it.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that start and end a block of text.
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Start tags that end an open element of the second kind, up to the nearest of the third.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
#: Tags and words in class, id or role that tell boilerplate or main text.
_SIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_MAIN_TAGS = frozenset("article main".split())
_SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner bar breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies copyright disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo promotion recommended related respond search share sharing sidebar signup social sponsor sponsored"
    " subscribe tags toolbar topbar widget widgets".split()
)
_MAIN_WORDS = frozenset("article articlebody body content entry main post story text".split())
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Page(HTMLParser):
    """The elements of a page in order, each with its parent, and its blocks of text with their elements.

    Unclosed and misplaced tags are mended the way browsers do it for common cases.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = ["html"], [-1], [frozenset()]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._text, self._at, self._hidden = [0], [], 0, 0
        self._open_tags: Counter[str] = Counter()
        self.links = [0]
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            self.blocks.append((self._at, text))
        self._text = []

    def _close(self, depth: int) -> None:
        for element in self._open[depth:]:
            self._hidden -= self.tags[element] in _HIDDEN
            self._open_tags[self.tags[element]] -= 1
            if self.tags[element] in _BLOCK:
                self._end_block()
        del self._open[depth:]

    def _close_nearest(self, tags: frozenset[str] | set[str], within: frozenset[str] | set[str] = frozenset()) -> None:
        if not any(self._open_tags[tag] for tag in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                self._close(depth)
            if tag in tags or tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html" or tag == "body" and self._open_tags[tag]:
            return
        if tag == "body" or tag not in _IN_HEAD and self.tags[self._open[-1]] == "head":
            self._close_nearest({"head"})
        if tag in _BLOCK:
            self._close_nearest({"p"}, {"table", "td", "th", "button"})
            self._end_block()
        if tag in _ENDS:
            self._close_nearest(*_ENDS[tag])
        if tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        described = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop")).lower()
        self.names.append(frozenset(_WORD.findall(described)))
        self.links.append(0)
        self._open.append(len(self.tags) - 1)
        self._hidden += tag in _HIDDEN
        self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close_nearest({tag}, _BLOCK if tag not in _BLOCK | _HIDDEN else frozenset())

    def handle_data(self, data: str) -> None:
        if self.tags[self._open[-1]] == "head" and not data.isspace():
            self._close_nearest({"head"})
        if self._hidden:
            return
        if not self._text:
            # A block belongs to the innermost block element around its beginning.
            self._at = next(e for e in reversed(self._open) if self.tags[e] in _BLOCK)
        self._text.append(data)
        if not data.isspace() and self._open_tags["a"]:
            self.links[self._at] += len(data)

    def features(self) -> np.ndarray:
        """One row per element: text and markup of its subtree, place, siblings, and telling tags and words."""
        count = len(self.tags)
        chars, links, words, blocks, size = (np.zeros(count) for _ in range(5))
        for element, text in self.blocks:
            chars[element] += len(text)
            words[element] += text.count(" ") + 1
            blocks[element] += 1
        links += self.links
        size += 1
        parents, depth, place, siblings = self.parents, np.zeros(count), np.zeros(count), np.zeros(count)
        for e in range(1, count):
            depth[e] = depth[parents[e]] + 1
            place[e] = siblings[parents[e]]
            siblings[parents[e]] += 1
        for column in (chars, links, words, blocks, size):
            for e in range(count - 1, 0, -1):
                column[parents[e]] += column[e]
        total = max(chars[0], 1)
        around = np.array([siblings[max(p, 0)] for p in parents])
        tells = lambda tags, names: np.array([(t in tags) + bool(n & names) for t, n in zip(self.tags, self.names)], float)
        side, main = tells(_SIDE_TAGS, _SIDE_WORDS), tells(_MAIN_TAGS, _MAIN_WORDS)
        # What holds nearly all text, such as a form around the whole page, says nothing about the parts inside.
        side[chars / total > 0.9] = 0
        side[[tag == "body" for tag in self.tags]] = 0
        in_main, in_side = np.zeros(count), np.zeros(count)
        for e in range(1, count):
            in_main[e] = max(in_main[parents[e]], main[parents[e]] > 0)
            in_side[e] = max(in_side[parents[e]], side[parents[e]] > main[parents[e]])
        kinds = [np.array([t in tags for t in self.tags], float) for tags in ({"p", "blockquote", "pre"}, {"li", "ul", "ol"}, {"h1", "h2", "h3"}, {"body", "html"})]
        return np.column_stack(
            [np.log1p(chars), links / np.maximum(chars, 1), chars / size, words / np.maximum(blocks, 1), chars / total, depth]
            + [place / np.maximum(around, 1), np.log1p(around), side, main, in_main, in_side, *kinds]
        )

    def best_parts(self, gains: np.ndarray) -> np.ndarray:
        """Which elements to keep so that their gains add up to the most, none without its parent."""
        best = gains.copy()
        for e in range(len(best) - 1, 0, -1):
            best[self.parents[e]] += max(best[e], 0)
        kept = best > 0
        for e in range(1, len(best)):
            kept[e] &= kept[self.parents[e]]
        return kept
