"""Places of pattern matches in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
#: Matches that are placed at a time.
PART = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row also where ``use`` repeats it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """Array of (start, kind, end, value): leftmost non-overlapping matches of ``pattern``.

    Places are code points from 0, ends exclusive.  The pattern has no empty
    match.  A split by the same pattern gives the text between the matches,
    whose lengths place them.  ``keep`` tells from a match's value whether to list it.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(values.alias("value"), F.split(text, pattern, -1).alias("gap")),
                     lambda pair: pair["value"].isNotNull())

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        pair["value"].alias("value"))
        found = F.array_append(state["found"], span)
        if keep:
            found = F.when(keep(pair["value"]), found).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    # Appending copies a list, so long lists are built in parts.
    def part(state: Column, some: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(NO_SPANS).alias("found"))
        return once(F.aggregate(some, start, step), lambda end: F.struct(
            end["at"].alias("at"), F.array_append(state["found"], end["found"]).alias("found")))

    parts = once(pairs, lambda all_pairs: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_pairs) / PART).cast("int")),
        lambda i: F.slice(all_pairs, i * PART + 1, PART)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{NO_SPANS}>").alias("found"))
    return F.flatten(F.aggregate(parts, start, part)["found"])


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
