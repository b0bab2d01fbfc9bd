"""A language detector for texts of any length, learned from labelled texts.

Letters are taken in runs of one to four, with a space before and after each
word, and hashed to a table of fixed size.  Each language has a log probability
for every cell, and a text belongs to the language in which its runs are most
probable.  A few words are enough, whatever the script and with or without spaces.

How probable a language's own runs are is known from the same counts, so a text
that is much less probable than that, in every language, is in none of them.

Spark counts the cells; a fitted detector holds ``CELLS`` numbers for each
language, however many texts it learned from.  It judges each row alone, so it
works on streams as in batch.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS = 1 << 18
LONGEST = 4
#: Added to each count, so that unseen runs are improbable but possible.
SMOOTHING = 0.02
#: A text may be less probable than usual by so many standard deviations of a mean over its letters.
TOLERANCE = 5.0
#: Texts that are judged at a time.
TEXTS = 200
_OTHER = re.compile(r"[\W\d_]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _letters(text: str | None) -> str:
    """Lower-case words between single spaces; empty without a letter."""
    spaced = _OTHER.sub(" ", unicodedata.normalize("NFC", text or "").lower()).strip()
    return f" {spaced} " if spaced else ""


def letter_cells(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The cell of every run of letters, and the row that it belongs to."""
    spelled = [_letters(text) for text in texts]
    codes = np.frombuffer("".join(spelled).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    rows = np.repeat(np.arange(len(spelled)), [len(text) for text in spelled])
    cells, owners, run = [], [], np.zeros(len(codes), np.uint64)
    for length in range(1, LONGEST + 1):
        run = run[:len(codes) - length + 1] * _FACTOR + codes[length - 1:] + np.uint64(1)
        whole = rows[:len(run)] == rows[length - 1:]
        mixed = (run ^ (run >> np.uint64(29))) * _FACTOR
        cells.append((mixed[whole] >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64))
        owners.append(rows[:len(run)][whole])
    return np.concatenate(cells), np.concatenate(owners)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, cell, n) of each batch of (lang, text)."""
    for batch in batches:
        langs, texts = (np.array(column.to_pylist(), object) for column in batch.columns)
        for lang in set(langs):
            some = texts[langs == lang]
            n = sum(np.bincount(letter_cells(some[i:i + TEXTS])[0], minlength=CELLS) for i in range(0, len(some), TEXTS))
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])],
                                             ["lang", "cell", "n"])


def count_letters(samples: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """(lang, cell, n) over the rows with a label: what a detector is made of.

    Labels are lower-cased.  Stored, the table is a saved detector.
    """
    return (samples.where(F.col(label).isNotNull()).select(F.lower(label).alias("lang"), F.col(text).alias("text"))
            .mapInArrow(_counted, "lang string, cell long, n long")
            .groupBy("lang", "cell").agg(F.sum("n").alias("n")))


class LanguageDetector:
    """Detects the languages of a table made by ``count_letters``."""

    def __init__(self, counts: DataFrame):
        found = counts.toPandas()  # CELLS rows for each language at most
        self.codes = sorted(found["lang"].unique())
        n = np.zeros((CELLS, len(self.codes)))
        n[found["cell"], found["lang"].map(self.codes.index)] = found["n"]
        shares = (n + SMOOTHING) / (n + SMOOTHING).sum(0)
        self.logs = np.log(shares).astype(np.float32)
        own = n / np.maximum(n.sum(0), 1)
        self.usual = (own * self.logs).sum(0)
        self.spread = np.sqrt((own * (self.logs - self.usual) ** 2).sum(0))

    @staticmethod
    def load(spark: SparkSession, path: str) -> LanguageDetector:
        return LanguageDetector(spark.read.parquet(path))

    def judge(self, texts: list[str | None]) -> list[str | None]:
        """The language of each text, or None without letters or in none of the languages."""
        if not self.codes:
            return [None] * len(texts)
        cells, rows = letter_cells(texts)
        runs = np.bincount(rows, minlength=len(texts))
        totals = np.stack([np.bincount(rows, self.logs[cells, i], len(texts)) for i in range(len(self.codes))], 1)
        best = totals.argmax(1)
        own = totals[np.arange(len(texts)), best] / np.maximum(runs, 1)
        letters = np.maximum(runs / LONGEST, 1)
        familiar = own >= self.usual[best] - TOLERANCE * self.spread[best] / np.sqrt(letters)
        return [self.codes[i] if known else None for i, known in zip(best, familiar & (runs > 0))]

    def detect(self, text: Column | str) -> Column:
        """The language code of a text; equal texts get equal codes, and ties go to the lowest."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.arrow_udf("string")
        def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                found: list[str | None] = []
                for begin in range(0, len(batch), TEXTS):
                    found += shared.value.judge(batch[begin:begin + TEXTS].to_pylist())
                yield pa.array(found, pa.string())
        return codes(text)
