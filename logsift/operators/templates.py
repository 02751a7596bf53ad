"""Log message templates: messages that differ only in variable words, put together."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import count_rows

ANY_WORD = "<*>"


@dataclass
class Template:
    words: list[str]
    requests: int
    example: str


def _pairs(words: list[str]) -> Iterator[tuple[int, int, str, str]]:
    """Two words side by side, with their place; pairs with a variable word are left out.

    Texts of equal length that agree in more than half of their words agree in one of these pairs.
    """
    for i in range(0, len(words), 2):
        pair = words[i : i + 2]
        if ANY_WORD not in pair:
            yield len(words), i, pair[0], pair[-1]


def merge_templates(found: Iterable[Template]) -> list[Template]:
    """Merge templates until no two of equal length have the same word in more than half of their places.

    Merged templates keep the words that they share; other places take any word. A
    template only ever loses words, so those set apart once stay apart.
    """
    kept: list[Template] = []
    by_pair: dict[tuple[int, int, str, str], list[Template]] = defaultdict(list)
    for new in found:
        pairs, near = list(_pairs(new.words)), None
        for old in {id(t): t for pair in pairs for t in by_pair.get(pair, ())}.values():
            same = sum(a == b != ANY_WORD for a, b in zip(old.words, new.words))
            if 2 * same > len(new.words):
                near = old
                break
        if near is None:
            kept.append(new)
            for pair in pairs:
                by_pair[pair].append(new)
        else:
            near.words = [a if a == b else ANY_WORD for a, b in zip(near.words, new.words)]
            near.requests += new.requests
            near.example = min(near.example, new.example)
    equal: dict[tuple[str, ...], Template] = {}
    for template in kept:
        same_words = equal.setdefault(tuple(template.words), template)
        if same_words is not template:
            same_words.requests += template.requests
            same_words.example = min(same_words.example, template.example)
    return list(equal.values())


def message_templates(logs: DataFrame) -> DataFrame:
    """The kinds of message that the log holds: template, requests and an example.

    Equal messages are counted first, so that only different ones are taken apart. Words
    with a digit are variable from the start, which leaves fewer still.
    These are merged in each task, and the resulting templates once more, all of one
    length together. Null messages are left out.
    """
    words = F.filter(F.split("message", r"[ \t\r\n]+"), lambda word: word != "")
    masked = F.transform(words, lambda word: F.when(word.rlike("[0-9]"), ANY_WORD).otherwise(word))
    messages = logs.where(F.col("message").isNotNull()).groupBy("message").agg(count_rows().alias("requests"))
    kinds = messages.groupBy(masked.alias("words")).agg(F.sum("requests").alias("requests"), F.min("message").alias("example"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = merge_templates(Template(**row) for batch in batches for row in batch.to_pylist())
        yield pa.RecordBatch.from_pylist([vars(row) for row in rows], pa.schema({"words": pa.list_(pa.string()), "requests": pa.int64(), "example": pa.string()}))

    schema = "words array<string>, requests long, example string"
    merged = kinds.mapInArrow(merge, schema).repartition(F.size("words")).mapInArrow(merge, schema)
    return merged.select(F.array_join("words", " ").alias("template"), "requests", "example")
