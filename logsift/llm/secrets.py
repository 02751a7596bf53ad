"""Finding and masking secrets in documents with a trigram index."""

from __future__ import annotations

from itertools import product
from re import _constants as sre
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.columns import joined_before, let
from logsift.sources.tables import stored


class Rule(NamedTuple):
    """A pattern, and the fewest characters that one of its groups must have (0: the whole match)."""

    pattern: str
    group: int = 0
    least: int = 1


#: Kinds of secrets: values assigned to telling names, cloud access keys, long hexadecimal strings.
RULES = {
    "assign": Rule(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": Rule(r"AKIA[A-Z0-9]{16,}"),
    "hex": Rule(r"[0-9a-f]{24,}"),
}
#: Alternatives followed up while reading a pattern; beyond them it is cut there.
_MOST_STRINGS = 64


def _join(heads: set[str], tails: set[str]) -> set[str] | None:
    return {a + b for a, b in product(heads, tails)} if len(heads) * len(tails) <= _MOST_STRINGS else None


def _strings(items, needed: list[set[str]]) -> set[str] | None:
    """All strings that part of a pattern matches, or None if they are too many.

    Adds to ``needed`` sets of strings one of which any match must contain.
    """
    exact: set[str] = {""}
    whole = True
    for kind, value in items:
        found: set[str] | None = None
        if kind is sre.LITERAL:
            found = {chr(value).lower()}
        elif kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
            found = {chr(c).lower() for _, c in value}
        elif kind is sre.SUBPATTERN:
            found = _strings(value[3], needed)
        elif kind is sre.BRANCH:
            parts = [_strings(branch, []) for branch in value[1]]
            found = None if None in parts else set().union(*parts)
        elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[:2] == (0, 1):
            inner = _strings(value[2], [])
            found = None if inner is None else inner | {""}
        joined = None if found is None else _join(exact, found)
        if joined is None:
            whole = False
            needed.append(exact)
            exact = found or {""}
        else:
            exact = joined
    if whole:
        return exact
    needed.append(exact)
    return None


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What trigrams a lower-cased text must hold to match: all of these, any of these, all of these.

    Empty if the pattern demands none; then every text has to be searched.
    """
    needed: list[set[str]] = []
    exact = _strings(_parser.parse(pattern), needed)
    clauses = [*needed, exact] if exact is not None else needed
    query = []
    for strings in clauses:
        shortest = [s for s in strings if not any(t != s and t in s for t in strings)]
        if all(len(s) >= 3 for s in shortest):
            query.append([sorted({s[i : i + 3] for i in range(len(s) - 2)}) for s in sorted(shortest)])
    return query


def _candidates(docs: DataFrame, queries: dict[str, list[list[list[str]]]]) -> DataFrame:
    """The rules worth trying on each document, as (of, rules); documents without any are left out.

    Builds an inverted index of the trigrams that rules ask for, one row per posting.
    Grouping the postings by document intersects the lists of all rules at once.
    """
    trigrams = sorted({t for query in queries.values() for clause in query for every in clause for t in every})
    text = F.lower("text")
    held = let(text, lambda x: F.array_compact(F.array(*(F.when(F.contains(x, F.lit(t)), t) for t in trigrams))))
    postings = stored(docs.select("id", F.explode(held).alias("trigram")), "secrets")
    found = postings.groupBy("id").agg(F.collect_set("trigram").alias("found"))
    holds = lambda every: F.size(F.array_except(F.array(*map(F.lit, every)), "found")) == 0
    matches = {}
    for name, query in queries.items():
        matches[name] = F.lit(True)
        for clause in query:
            any_of = F.lit(False)
            for every in clause:
                any_of |= holds(every)
            matches[name] &= any_of
    rules = F.array_compact(F.array(*(F.when(m, name) for name, m in matches.items())))
    return stored(found.select(F.col("id").alias("of"), rules.alias("rules")).where(F.size("rules") > 0), "secrets")


def _spans(text: Column, order: int, name: str, rule: Rule) -> Column:
    """Matches of a rule, leftmost first and without overlaps, as structs with start and end in code points.

    Places follow from the lengths of the matches and of the text between them.
    """
    size = lambda match: F.char_length(F.regexp_extract(match, rule.pattern, rule.group))
    steps = let(
        F.split(text, rule.pattern, -1),
        lambda gaps: F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
            lambda m, i: F.struct(F.char_length(F.get(gaps, i)).alias("gap"), F.char_length(m).alias("size"), size(m).alias("value")),
        ),
    )

    def span(step: Column, before: Column) -> Column:
        begin = before + step["gap"]
        place = F.struct(begin.alias("start"), F.lit(order).alias("kind"), (begin + step["size"]).alias("end"), F.lit(name).alias("name"))
        return F.when(step["value"] >= rule.least, place)

    length = lambda step: step["gap"] + step["size"]
    return let(steps, lambda x: F.array_compact(F.zip_with(x, joined_before(x, length, lambda a, b: a + b), span)))


def with_secrets(
    docs: DataFrame, rules: dict[str, Rule] = RULES, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find the matches of every rule in every document.

    Returns row (a struct with all columns of ``docs``) and secrets: an array of
    structs with start, kind (the rule's place in ``rules``), end and name, by start
    and then kind. Places count code points from 0; ends are exclusive. A rule that
    demands trigrams is tried only on documents whose trigrams satisfy it; others are
    tried on all. A null text has no secrets.
    """
    queries = {name: query for name, rule in rules.items() if (query := trigram_query(rule.pattern))}
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.struct("*").alias("row"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,name:string>>")
    if queries:
        candidates = _candidates(rows, queries)
        # An id with several rows has one set of candidates, which then holds for each of them.
        rows = rows.join(candidates, F.col("id").eqNullSafe(F.col("of")), "left")
    found = []
    for order, (name, rule) in enumerate(rules.items()):
        tried = F.array_contains("rules", name) if name in queries else F.lit(True)
        found.append(F.when(tried & F.col("text").rlike(rule.pattern), _spans(F.col("text"), order, name, rule)).otherwise(none))
    return rows.select("row", F.sort_array(F.concat(*found)).alias("secrets"))


def _masked(text: Column, secrets: Column, mask: str) -> Column:
    """The text with its secrets masked, put together once from the pieces between them.

    Pieces are cut from a form of the text with four bytes for each character, where any
    place is found at once.
    """
    wide = "UTF-32"

    def put_together(all_bytes: Column) -> Column:
        cut = lambda start, end: F.decode(F.substring(all_bytes, 4 * start + 1, 4 * (end - start)), wide)
        piece = lambda secret, before: F.when(secret["start"] >= before, F.concat(cut(before, secret["start"]), F.lit(mask)))
        pieces = F.zip_with(secrets, joined_before(secrets, lambda s: s["end"], F.greatest), piece)
        last = F.array_max(F.transform(secrets, lambda s: s["end"]))
        return F.concat(F.array_join(pieces, ""), cut(last, F.char_length(text)))

    return F.when(F.size(secrets) == 0, text).otherwise(let(F.encode(text, wide), put_together))


def mask_secrets(
    docs: DataFrame, rules: dict[str, Rule] = RULES, *, mask: str = "[secret]", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents, with all their columns, and every secret in their text replaced by ``mask``.

    Secrets that overlap are replaced together.
    """
    found = with_secrets(docs, rules, id_col=id_col, text_col=text_col)
    text = _masked(F.col("row")[text_col], F.col("secrets"), mask)
    return found.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def list_secrets(
    docs: DataFrame, rules: dict[str, Rule] = RULES, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, the number of secrets of each kind as n_<kind>, and spans (kind:start:end, comma-joined)."""
    found = with_secrets(docs, rules, id_col=id_col, text_col=text_col)
    number = lambda name: F.size(F.filter("secrets", lambda s: s["name"] == name)).cast("long").alias(f"n_{name}")
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")
    return found.select(F.col("row")[id_col].alias(id_col), *map(number, rules), spans.alias("spans"))
