"""Small helpers for column expressions over texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` evaluated once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def joined_before(items: Column, value: Callable[[Column], Column], join: Callable[[Column, Column], Column]) -> Column:
    """For each item of an array, the whole numbers of all items before it joined, from 0 on.

    ``join`` is a sum, a maximum or the like. Arrays can't be appended to in place, so
    items go through in runs of a few hundred, each copied on its own; that keeps the
    time in proportion for very long arrays.
    """
    length = 256

    def through(part: Column, start: Column, value: Callable[[Column], Column]) -> Column:
        first = F.struct(start.alias("now"), F.array().cast("array<int>").alias("before"))
        add = lambda done, item: F.struct(
            join(done["now"], value(item)).alias("now"), F.concat(done["before"], F.array(done["now"])).alias("before")
        )
        return F.aggregate(part, first, add, lambda done: done["before"])

    def over_runs(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(length))
        return let(F.transform(starts, lambda at: F.slice(items, at, length)), over)

    def over(runs: Column) -> Column:
        totals = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda done, item: join(done, value(item))))
        return F.flatten(F.zip_with(runs, through(totals, F.lit(0), lambda total: total), lambda run, start: through(run, start, value)))

    return let(items, over_runs)


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    # Splitting at one fixed character is much faster than at a pattern.
    return F.filter(F.split(text, " "), lambda w: w != "")
