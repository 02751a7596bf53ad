"""Quality rules for documents, run as a short-circuit cascade."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.columns import WORD, let, words
from logsift.sources.tables import stored

#: Words in a window that counts as repeated when it occurs twice (see ``repeated_words``).
_WINDOW = 8
#: Bits that hold the place of a window in all but the longest texts; the others hold its hash.
_PLACE_BITS = 24
#: Rows on which the cascade measures its rules.
_SAMPLE_ROWS = 2000


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of 8 words found twice or more in the text.

    Compares hashes of windows: those of 2 words are joined to 4 and then to 8. Windows
    that run past the end are shorter and match no other. Only if two hashes are equal
    are windows sorted by hash, so that equal ones are neighbours, and the words under
    them counted.
    """

    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    windows = joined(joined(joined(tokens, 1), 2), 4)

    def covered(found: Column) -> Column:
        # Hash above, place below: numbers sort much faster than structs, which only texts with more places need.
        place = (1 << _PLACE_BITS) - 1
        numbers = F.sort_array(F.transform(found, lambda h, i: h.bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long"))))
        structs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        by_hash = F.when(F.size(found) <= place + 1, F.transform(numbers, lambda x: x.bitwiseAND(F.lit(place)).cast("int"))).otherwise(
            F.transform(structs, lambda x: x["place"])
        )
        # Neighbours agree in the upper bits of their hashes or not; whole hashes decide.
        same = lambda at, other: F.coalesce(F.get(found, at) == F.get(found, other), F.lit(False))
        repeats = let(by_hash, lambda s: F.transform(s, lambda at, k: F.when(same(at, F.get(s, k - 1)) | same(at, F.get(s, k + 1)), at)))
        start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("words"))
        count = lambda a, i: F.struct(
            (i + _WINDOW).alias("upto"), (a["words"] + i + _WINDOW - F.greatest(i, a["upto"])).cast("int").alias("words")
        )
        return F.aggregate(F.sort_array(F.array_compact(repeats)), start, count, lambda a: a["words"])

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def stuttered_words(tokens: Column) -> Column:
    """Words equal to the word before them."""
    return let(tokens, lambda t: F.size(F.filter(t, lambda w, i: (i > 0) & (w == F.get(t, i - 1)))))


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(WORD))


def text_metrics(text: Column) -> Column:
    """What the rules look at, as one struct of whole numbers; all 0 for a null text."""
    number = lambda value, name: value.cast("long").alias(name)
    of_words = let(
        words(text),
        lambda t: F.struct(
            number(F.size(t), "n_words"),
            number(F.aggregate(t, F.lit(0), lambda n, w: n + F.char_length(w)), "word_chars"),
            number(repeated_words(t), "n_repeat_words"),
            number(stuttered_words(t), "n_stuttered"),
        ),
    )
    of_lines = let(_lines(text), lambda x: F.struct(number(F.size(x), "n_lines"), number(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines")))
    symbols = F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0))
    return let(
        F.struct(of_words.alias("w"), of_lines.alias("l")),
        lambda m: F.struct(
            *(m["w"][n].alias(n) for n in ("n_words", "word_chars", "n_repeat_words", "n_stuttered")),
            *(m["l"][n].alias(n) for n in ("n_lines", "n_dup_lines")),
            number(symbols, "n_symbols"),
        ),
    )


def default_rules(text: Column, metrics: Column | None = None) -> dict[str, Column]:
    """Rules by name; each is true for a text that it rejects.

    With ``metrics`` (of ``text_metrics``) the rules read those. Without, each works out
    from the text what it needs, so that a rule that isn't reached costs nothing.
    """
    m = (lambda name, _: metrics[name]) if metrics is not None else (lambda _, value: value())
    lines = lambda: F.size(_lines(text))
    n_words = lambda: m("n_words", lambda: F.size(words(text)))
    repeated_lines = lambda: let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    symbols = lambda: F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0))
    return {
        "short": n_words() < 20,
        "repeated_windows": 100 * m("n_repeat_words", lambda: repeated_words(words(text))) > 30 * n_words(),
        "stuttering": 5 * m("n_stuttered", lambda: stuttered_words(words(text))) > n_words(),
        "repeated_lines": 2 * m("n_dup_lines", repeated_lines) > m("n_lines", lines),
        "symbols": 10 * m("n_symbols", symbols) > n_words(),
    }


def order_rules(docs: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by documents rejected per second, best first, measured on about 2,000 rows of ``docs``."""
    share = min(1.0, _SAMPLE_ROWS / max(1, docs.count()))
    sample = stored(docs.sample(share, seed=1), "quality")
    worth = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.where(rejects).count()
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -worth[name])


def first_failure(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule, in the given order, that rejects a document; null if none does.

    Rules after that one are not evaluated. Whether a document fails doesn't depend on
    the order, only the name does.
    """
    verdict = F.when(rules[order[0]], order[0])
    for name in order[1:]:
        verdict = verdict.when(rules[name], name)
    return verdict


def keep_good_documents(
    docs: DataFrame, *, text_col: str = "text", rules: Callable[[Column], dict[str, Column]] = default_rules
) -> DataFrame:
    """The documents, with all their columns, that no rule rejects. A null text has no words."""
    tests = rules(F.col(text_col))
    return docs.where(first_failure(tests, order_rules(docs, tests)).isNull())


def rate_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure and judge every document.

    Returns id, the numbers of ``text_metrics``, base_failed (rejected for shortness or
    repeated windows) and kept (no rule rejects it).
    """
    rows = docs.select(F.col(id_col).alias("id"), text_metrics(F.col(text_col)).alias("metrics"))
    rules = default_rules(F.lit(None), F.col("metrics"))
    failure = first_failure(rules, order_rules(docs, default_rules(F.col(text_col))))
    base = rules["short"] | rules["repeated_windows"]
    return rows.select(F.col("id").alias(id_col), "metrics.*", base.alias("base_failed"), failure.isNull().alias("kept"))
