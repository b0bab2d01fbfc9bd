"""Toxicity scores from a factorization machine over hashed terms.

A factorization machine adds to each term's own weight the product of two small
vectors for each pair of terms in a text, so a pair can count for more, or less,
than its terms do apart: an insult beside the name of a group, for instance.

Terms are words and word beginnings, hashed to 32 bits.  The model learns from a
bounded sample of labelled documents and then scores every document in one pass.
It weighs two kinds of terms: those whose presence differs most between the
labels, and those that tell texts apart best whatever the label, since a pair can
matter though neither of its terms does alone.  A pair of terms that are both rare
and harmless by themselves stays unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwash.sources.tables import read_table

#: Labelled documents that a model learns from, at most.
SAMPLE = 12_000
#: Terms with weights: by their difference between the labels, and by how evenly they divide the texts.
TERMS, DIVIDING = 512, 256
#: Lengths of word beginnings that count as terms, so that inflections share evidence.
BEGINNINGS = (4, 5, 6, 7)
#: A text with this score or more is toxic.
THRESHOLD = 0.7
_WORD = re.compile(r"[^\W\d_]+")


def _word_terms(word: str) -> list[int]:
    """Hashes of a word and its beginnings, as signed 32-bit numbers."""
    terms = [word, *("^" + word[:n] for n in BEGINNINGS if len(word) > n)]
    return [crc32(t.encode("utf-8", "surrogatepass")) - (1 << 31) for t in terms]


def _terms(text: str | None) -> list[int]:
    return sorted({t for w in set(_WORD.findall((text or "").lower())) for t in _word_terms(w)})


def _term_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, terms) of each (label, text)."""
    for batch in batches:
        terms = pa.array([_terms(t.as_py()) for t in batch.column(1)], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), terms], ["label", "terms"])


@dataclass
class Model:
    """``weights`` has a row for each term: its own weight, then its vector."""

    terms: dict[int, int]
    weights: np.ndarray
    bias: float

    def score(self, found: Iterable[int]) -> float:
        """The probability of label 1 for a text with these (distinct) places of ``terms``."""
        rows = self.weights[list(found)]
        total = rows.sum(0)
        value = self.bias + total[0] + 0.5 * (total[1:] ** 2 - (rows[:, 1:] ** 2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(value, -500, 500))))


def train(texts: list[list[int]], labels: list[int], size: int, vector: int = 4, steps: int = 150,
          rate: float = 0.05, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias that fit ``labels`` to texts given as places 0..size-1 of terms.

    Minimises the logistic loss, both labels counting equally, with Adam steps
    over all texts.
    """
    y = np.array(labels, float)
    present = np.zeros((len(texts), size), np.float32)
    for row, places in zip(present, texts):
        row[places] = 1
    balance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    start = np.random.default_rng(0).normal(0, 0.01, (size, vector + 1))
    start[:, 0] = 0
    state = np.r_[start.ravel(), 0.0]
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, bias = state[:-1].reshape(size, vector + 1), state[-1]
        sums = present @ weights[:, 1:]
        value = bias + present @ weights[:, 0] + 0.5 * (sums**2 - present @ weights[:, 1:]**2).sum(1)
        error = (1 / (1 + np.exp(-np.clip(value, -30, 30))) - y) * balance
        own = present.T @ error
        pairs = present.T @ (error[:, None] * sums) - weights[:, 1:] * own[:, None]
        slope = np.r_[(np.c_[own, pairs] + penalty * weights).ravel(), error.sum()]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        state = state - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return state[:-1].reshape(size, vector + 1), float(state[-1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, terms: int = TERMS,
        dividing: int = DIVIDING) -> Model | None:
    """Learn from labelled documents; None without documents of both labels.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic.  Of several
    labels of one document the largest counts, and repeated documents count each
    time.  No more than ``sample`` labelled documents are read, chosen by a hash of
    their doc_id.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    lists = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
             .mapInArrow(_term_lists, "label int, terms array<int>").persist())
    try:
        n, positive = lists.agg(F.count("label"), F.sum("label")).first()
        if not positive or positive == n:
            return None
        share = positive / n
        seen, toxic = F.col("seen"), F.col("toxic")
        weight = F.abs(toxic - seen * share) / F.sqrt(seen * share * (1 - share) + 1)
        counts = (lists.select("label", F.explode("terms").alias("term")).groupBy("term")
                  .agg(F.count(F.lit(1)).alias("seen"), F.sum("label").alias("toxic")).where(seen >= 3).persist())
        best = [row.term for order, most in ((weight, terms), (F.least(seen, n - seen), dividing))
                for row in counts.orderBy(order.desc(), "term").limit(most).collect()]
        counts.unpersist()
        places = {term: i for i, term in enumerate(dict.fromkeys(best))}
        if not places:
            return None
        known = F.array(*map(F.lit, places))
        rows = lists.select("label", F.array_intersect("terms", known).alias("terms")).collect()
    finally:
        lists.unpersist()
    weights, bias = train([[places[t] for t in row.terms] for row in rows],
                          [row.label for row in rows], len(places))
    return Model(places, weights, bias)


def _scores(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    class Places(dict):
        """word -> places of its terms in the model; most words have none."""

        def __missing__(self, word: str) -> tuple[int, ...]:
            if len(self) >= 400_000:
                self.clear()
            self[word] = found = tuple(model.terms[t] for t in _word_terms(word) if t in model.terms)
            return found

    places = Places()
    for batch in batches:
        scores = []
        for text in batch.column(1):
            found: set[int] = set()
            for word in set(_WORD.findall((text.as_py() or "").lower())):
                found.update(places[word])
            scores.append(model.score(found))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                         ["doc_id", "score"])


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``THRESHOLD`` on) of each row of ``docs``.

    Only the text is scored, all of it; null counts as empty.  Without a model
    every score is 0.
    """
    if model is None:
        scored = docs.select("doc_id", F.lit(0.0).alias("score"))
    else:
        scored = docs.select("doc_id", "text").mapInArrow(
            lambda batches: _scores(batches, model), docs.select("doc_id").schema.add("score", "double"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is toxic; all columns stay."""
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    if model is None:
        return docs

    def verdicts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.RecordBatch.from_arrays([batch.column("text")] * 2, ["doc_id", "text"])
            scores = next(_scores([pairs], model)).column("score").to_numpy()
            yield batch.filter(pa.array(scores < THRESHOLD))

    return docs.mapInArrow(verdicts, docs.schema)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from labels that are not held out."""
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                     "score", "predicted")
