"""Lexicon sentiment: the mean weight of the tokens found in a lexicon."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwash.functions.text import tokens


def lexicon_entries(lexicon: DataFrame, token: str = "token", weight: str = "weight"
                    ) -> list[tuple[str, int]]:
    """A lexicon, which is a curated word list, as (token, weight) pairs."""
    rows = lexicon.select(token, weight).collect()
    return [(r[0], int(r[1])) for r in rows if r[0] is not None and r[1] is not None]


def lexicon_score(text: Column | str, entries: list[tuple[str, int]]) -> Column:
    """Mean of weight / 1000 over the token occurrences found in the lexicon.

    Tokens are those of :func:`postwash.functions.text.tokens`; a token found
    twice counts twice.  Gives 0.0 when nothing matches or the text is null, so
    with weights in [-1000, 1000] the score lies in [-1, 1].  Entries that are not
    tokens themselves (emoticons) can never match.
    """
    if not entries:
        return F.lit(0.0)
    # One constant, whatever the lexicon's size; Spark parses it once per plan.
    lookup = F.from_json(F.lit(json.dumps(dict(entries))), "map<string, bigint>")
    hits = F.filter(F.transform(tokens(text), lambda t: F.try_element_at(lookup, t)),
                    lambda w: w.isNotNull())
    total = F.aggregate(hits, F.lit(0).cast("long"), lambda acc, w: acc + w)
    n = F.size(hits)
    return F.when(n > 0, total.cast("double") / (n * F.lit(1000.0))).otherwise(F.lit(0.0))
