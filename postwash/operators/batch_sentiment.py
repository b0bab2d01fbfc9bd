"""Sentiment scored by a model that Python workers load once and run on batches.

``score_in_batches`` takes any such model: a function that loads it on a worker
and returns another that scores an array of texts.  ``LetterSentiment`` is one
that needs no dictionary and no words: it learns from ratings how probable runs
of letters are in negative, neutral and positive texts, in any mix of languages.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwash.operators.language_detector import LanguageDetector, count_letters, letter_cells

#: Scores an array of texts: a class in {-1, 0, 1} and a score in [-1, 1] for each.
Scorer = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
SCORED = T.StructType([T.StructField("predicted", T.IntegerType()), T.StructField("score", T.DoubleType())])
#: Texts that a model gets at a time.
BATCH = 200


def score_in_batches(text: Column | str, load: Callable[[], Scorer], batch: int = BATCH) -> Column:
    """(predicted int, score double) of each text, in batch and on streams; null for a null text.

    ``load`` runs once in each Python worker, so a large model isn't read again
    for every batch of rows.
    """
    def load_for_worker() -> Callable[[np.ndarray], dict[str, np.ndarray]]:
        scorer = load()

        def predict(texts: np.ndarray) -> dict[str, np.ndarray]:
            return dict(zip(("predicted", "score"), scorer(texts)))
        return predict

    column = F.col(text) if isinstance(text, str) else text
    judged = predict_batch_udf(load_for_worker, return_type=SCORED, batch_size=batch)
    return F.when(column.isNotNull(), judged(F.coalesce(column, F.lit(""))))


def fit_letter_sentiment(ratings: DataFrame, text: str = "text", rating: str = "rating") -> DataFrame:
    """The counts that a ``LetterSentiment`` is made of, from texts rated -1, 0 or 1; stored, they are a saved model."""
    return count_letters(ratings.where(F.col(rating).isin(-1, 0, 1)).withColumn(rating, F.col(rating).cast("string")),
                         text, rating)


class LetterSentiment:
    """Naive Bayes over hashed runs of letters, with one table of fixed size for each class."""

    def __init__(self, counts: DataFrame):
        learned = LanguageDetector(counts)
        if not learned.codes:
            raise ValueError("there are no rated texts to learn from")
        order = np.argsort([int(code) for code in learned.codes])
        self.classes = np.array(learned.codes, int)[order]
        self.logs = learned.logs[:, order]

    def __call__(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Equal texts get equal results, whatever else is in the batch; a text without letters is neutral."""
        cells, rows = letter_cells(texts)
        runs = np.bincount(rows, minlength=len(texts))
        totals = np.stack([np.bincount(rows, logs[cells], len(texts)) for logs in self.logs.T], 1)
        # Overlapping runs repeat one another's evidence; the root keeps long texts from all scoring -1 or 1.
        odds = np.exp((totals - totals.max(1, keepdims=True)) / np.sqrt(np.maximum(runs, 1))[:, None])
        score = (odds * self.classes).sum(1) / odds.sum(1)
        read = runs > 0
        return np.where(read, self.classes[totals.argmax(1)], 0).astype(np.int32), np.where(read, score, 0.0)

    def load(self) -> Callable[[], Scorer]:
        """A loader for ``score_in_batches``: workers fetch the tables from a broadcast."""
        shared = SparkSession.active().sparkContext.broadcast(self)
        return lambda: shared.value
