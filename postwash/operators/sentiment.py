"""Sentiment scoring of text columns with a token lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postwash.functions.sentiment import lexicon_entries, lexicon_score


def score_sentiment(df: DataFrame, column: str, lexicon: DataFrame,
                    out: str = "sentiment_score") -> DataFrame:
    """Add ``out``: the mean lexicon weight / 1000 of the column's tokens, 0 without a match.

    The lexicon becomes a constant of the plan, so scores are row-local and work
    on streams as well.
    """
    return df.withColumn(out, lexicon_score(column, lexicon_entries(lexicon)))
