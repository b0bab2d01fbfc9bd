"""Character-trigram language profiles: fit from labelled text, then detect.

Profiles are a table (lang, gram, n, weight): ``n`` counts a trigram in a
language's samples and ``weight`` is the add-one smoothed log probability
round(1e6 * ln((n + 1) / (N + V))), with N the language's gram total and V the
distinct grams over all languages.  Integer weights make sums exact and equal
across engines.

Detection judges each row alone, so it works on streams as in batch.  Only
grams that make up at least ``RARE`` of a language's total tell languages
apart, which bounds what tasks hold at 1 / ``RARE`` grams for each language,
however many samples were profiled.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwash.functions.language import language_voter

#: Characters of a sample that are profiled.
PROFILE_PREFIX = 1000
#: Share of a language's grams below which a gram counts as unseen.
RARE = 1e-5
#: Share from which a gram is usual in a language.
USUAL = 2e-4
#: A text in a profiled language consists of its usual grams to this share at least.
FAMILIAR = 0.58


def trigrams(text: Column | str, prefix: int | None = None) -> Column:
    """All overlapping 3-character runs of the lower-cased text, or of its
    first ``prefix`` characters (spaces, line feeds and punctuation included); [] when shorter."""
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    if prefix is not None:
        t = F.substring(t, 1, prefix)
    # The lookahead captures three code points and the match takes one, so runs overlap.
    return F.coalesce(F.regexp_extract_all(t, F.lit(r"(?s)(?=(.{3}))."), F.lit(1)),
                      F.array().cast("array<string>"))


def fit_language_profiles(samples: DataFrame, text: str = "text", label: str = "lang",
                          prefix: int = PROFILE_PREFIX) -> DataFrame:
    """Profiles (lang, gram, n, weight) from rows with a non-null label."""
    labelled = samples.where(F.col(label).isNotNull()).select(
        F.lower(label).alias("lang"), F.explode(trigrams(text, prefix)).alias("gram"))
    counts = labelled.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("_N"))
    vocabulary = counts.agg(F.countDistinct("gram")).scalar()
    return (counts.join(totals, "lang")
            .withColumn("weight", F.round(F.lit(1e6) * F.log((F.col("n") + 1) / (F.col("_N") + vocabulary)))
                        .cast("long"))
            .select("lang", "gram", "n", "weight"))


def profile_judge(profiles: DataFrame, known_only: bool = False) -> Callable[[str | None], str | None]:
    """A function text -> code that holds the common grams of ``profiles``."""
    vote = language_voter(fallback=None) if known_only else None
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    common = profiles.select("lang", "gram", share.alias("share")).where(F.col("share") >= RARE).toPandas()
    codes = sorted(common["lang"].unique())
    grams = {gram: i for i, gram in enumerate(common["gram"].unique())}
    logs = np.full((len(grams) + 1, len(codes)), math.log(RARE))
    logs[common["gram"].map(grams), common["lang"].map(codes.index)] = np.log(common["share"])

    def judge(text: str | None) -> str | None:
        if not codes or text is None or not any(map(str.isalpha, text)):
            return None
        t = unicodedata.normalize("NFC", text).lower()
        found = logs[[grams.get(t[i:i + 3], -1) for i in range(max(len(t) - 2, 1))]]
        best = int(found.sum(axis=0).argmax())
        if vote and (found[:, best] >= math.log(USUAL)).mean() < FAMILIAR and vote(text) != codes[best]:
            return None
        return codes[best]

    return judge


def detect_with_profiles(text: Column | str, profiles: DataFrame, known_only: bool = False) -> Column:
    """The profiled language that a text resembles most, by the whole text.

    Ties go to the lowest code; null and text without a letter give null.  With
    ``known_only``, so does text in a language without a profile: its grams are
    mostly unusual in the language it resembles, whose stop words it doesn't use.
    """
    judge = profile_judge(profiles, known_only)

    @F.pandas_udf("string")
    def detect(texts: pd.Series) -> pd.Series:
        return pd.Series([judge(t) for t in texts], dtype=object)

    return detect(text)
