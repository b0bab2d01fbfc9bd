"""Collocations: phrases of two to four words that occur together more than apart.

Counting every phrase of a corpus is wasteful, since nearly all are rare.  After
Toivonen, a sample of the documents proposes the frequent phrases.  A full pass
then counts those and their negative border: every phrase whose parts, without
its first or its last word, are both proposed.  Border phrases that turn out to be
frequent were missed by the sample, and longer phrases that hold them may have been
left out.  An expansion pass therefore also counts every phrase left out so far
whose counted parts are all frequent.  That closes the search: every frequent
phrase has been counted then, whatever the sample was.

The first pass knows phrases by a hash, which is little to shuffle for the many rare
ones and can only count too much.  The expansion pass spells out what is frequent by
those counts and counts it exactly.  A phrase that the sample holds twice as often as
it takes to be frequent would nearly always pass the first count, and most tasks hold
it, so it skips that count and is only counted exactly.  What is proposed or frequent
reaches the tasks as a bitmap of fixed size.  A phrase that shares its bit with
another is counted without need, which changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwash.llm.shingles import WordHashes, mix
from postwash.session import written
from postwash.sources.tables import read_table

LONGEST = 4
#: Occurrences that make a phrase frequent.
SUPPORT = 30
#: One document in so many is in the sample, which proposes phrases that it holds three times.
SAMPLED, PROPOSED = 8, 3
#: A phrase is dropped for a longer one that holds it, if that is so frequent, in percent.
COVERED = 80
#: Phrases listed for each language.
LISTED = 2000
#: Bits of the proposals' bitmap: 8 MB.
BITS = 1 << 26
#: Bits of a phrase's hash that are shuffled: phrases that share them are counted together, and apart later.
HASHED = np.int64((1 << 40) - 1)
#: Words that a task counts at a time, at least.
WORDS = 250_000

_BREAK = b","
_BREAKS = bytes.maketrans(b".;:!?\n\x0b\x0c\r", _BREAK * 9)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes) -> list[bytes]:
    """The words of a text with A-Z in lower case, and a comma wherever a phrase can't go on."""
    return text.lower().translate(_BREAKS).replace(_BREAK, b" , ").split()


class _Phrases:
    """The distinct phrases of one length in a list of words."""

    def __init__(self, at: np.ndarray, numbers: np.ndarray, known: np.ndarray,
                 spelled: Callable[[np.ndarray], list[bytes]]):
        self.at = at  #: for each place the phrase that starts there, or -1
        self.numbers = numbers
        self.known = known  #: whether an earlier pass counted the phrase
        self.spelled = spelled  #: the texts of some phrases
        self.n = np.bincount(at[at >= 0], minlength=len(numbers))


@dataclass
class _Marks:
    """Bitmaps of the phrases that the sample proposed and, in an expansion pass, of those taken for frequent."""

    proposed: np.ndarray | None = None
    frequent: np.ndarray | None = None
    likely: np.ndarray | None = None  #: proposals taken for frequent without a count by their hash

    def countable(self, parts: _Phrases) -> np.ndarray:
        """Which phrases can be parts of the longer ones that this pass counts."""
        if self.proposed is None:
            return np.ones(len(parts.numbers), bool)
        if self.frequent is None:
            return _marked(self.proposed, parts.numbers)
        return ~parts.known | _marked(self.frequent, parts.numbers)


def _marked(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers & np.uint64(BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _single(tokens: list[bytes], known: WordHashes, seed: np.uint64, counted: bool) -> _Phrases:
    """The words themselves."""
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    at, texts = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    numbers = mix(np.fromiter(map(known.__getitem__, texts), np.uint64, len(texts)) + seed)
    at[at == texts.index(_BREAK)] = -1
    return _Phrases(at, numbers, np.full(len(texts), counted), lambda some: [texts[i] for i in some.tolist()])


def _longer(single: _Phrases, parts: _Phrases, length: int, marks: _Marks) -> _Phrases:
    """The countable phrases of ``length`` words; ``parts`` have one word less."""
    usable = parts.at >= 0
    usable[usable] = marks.countable(parts)[parts.at[usable]]
    places = np.flatnonzero(usable[:-1] & usable[1:])
    codes, pairs = pd.factorize(parts.at[places] * len(single.numbers) + single.at[places + length - 1])
    example = np.empty(len(pairs), np.int64)
    example[codes] = places
    first, last = np.divmod(pairs, len(single.numbers))
    known = parts.known
    if marks.frequent is not None:
        known = known & _marked(marks.proposed, parts.numbers)
    at = np.full(len(single.at), -1)
    at[places] = codes
    return _Phrases(at, mix(parts.numbers[first] * _FACTOR + single.numbers[last]),
                    known[first] & known[parts.at[example + 1]],
                    lambda some: [a + b" " + b for a, b in zip(parts.spelled(first[some]), single.spelled(last[some]))])


def _levels(lang: str, tokens: list[bytes], known: WordHashes, marks: _Marks, longest: int) -> Iterator[_Phrases]:
    seed = np.uint64(known[lang.encode("utf-8", "surrogatepass")])
    level = single = _single(tokens, known, seed, marks.frequent is not None)
    yield single
    for length in range(2, longest + 1):
        level = _longer(single, level, length, marks)
        yield level


def _numbers(lang: str, tokens: list[bytes], known: WordHashes, marks: _Marks) -> Iterator[pa.RecordBatch]:
    """(number, n) of the countable phrases but the likely ones; in the sample, of those that can be part of a longer one."""
    for level in _levels(lang, tokens, known, marks, LONGEST - (marks.proposed is None)):
        counted = slice(None) if marks.likely is None else ~_marked(marks.likely, level.numbers)
        yield pa.RecordBatch.from_arrays([pa.array(level.numbers[counted].view(np.int64) & HASHED), pa.array(level.n[counted])],
                                         ["number", "n"])


def _spelled(lang: str, tokens: list[bytes], known: WordHashes, marks: _Marks) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n) of what is frequent by its hash or was left out; the number of all words has no phrase."""
    def batch(phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrases, pa.array(n)],
                                          ["lang", "phrase", "n"])

    for length, level in enumerate(_levels(lang, tokens, known, marks, LONGEST), 1):
        if length == 1:
            yield batch(pa.array([None], pa.string()), level.n.sum(keepdims=True))
        some = np.flatnonzero(marks.countable(level) & (level.n > 0))
        yield batch(pa.array(level.spelled(some), pa.binary()).cast(pa.string()), level.n[some])


def _each(docs: DataFrame, count: Callable, marks: _Marks, schema: str) -> DataFrame:
    """``count`` over the words of (lang, text), some at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pending, size = WordHashes(100_000), {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                found = words((text.as_py() or "").encode("utf-8", "surrogatepass"))
                pending.setdefault(lang.as_py(), [_BREAK]).extend(found + [_BREAK])
                size += len(found) + 1
                if size >= WORDS:
                    for some in pending.items():
                        yield from count(*some, known, shared.value)
                    pending, size = {}, 0
        for some in pending.items():
            yield from count(*some, known, shared.value)

    return docs.mapInArrow(rows, schema)


def _frequent(docs: DataFrame, marks: _Marks, *least: int) -> list[np.ndarray]:
    """For each of ``least``, a bit for the number of each countable phrase with so many occurrences.

    Spark builds the bitmap in parts of 4 KB, so the driver gets as much as it holds, however many numbers there are.
    """
    numbers = (_each(docs, _numbers, marks, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
               .where(F.col("n") >= min(least)))
    place = F.col("number").bitwiseAND(BITS - 1) + 1  # bitmap positions count from 1
    parts = (numbers.select("n", F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
             .groupBy("part").agg(*[F.bitmap_construct_agg(F.when(F.col("n") >= some, F.col("bit"))) for some in least]))
    bitmaps = [np.zeros(BITS // 8, np.uint8) for _ in least]
    for part, *found in parts.toLocalIterator():
        for bits, some in zip(bitmaps, found):
            bits[(part - 1) * len(some):part * len(some)] = np.frombuffer(some, np.uint8)
    return bitmaps


def frequent_phrases(docs: DataFrame, sampled: int = SAMPLED) -> DataFrame:
    """(lang, phrase, n) of all phrases of one to four words with 30 occurrences in a language.

    Words are runs of bytes other than spaces and tabs, with A-Z in lower case.
    A phrase goes over no line end and none of ``.,;:!?``.  A null language
    counts as ``und``; null and empty texts have no words, and repeated rows
    count each time.  A row without a phrase has the number of all words of the
    language.  ``docs`` has doc_id, lang and text and is read three times.  One
    document in ``sampled`` is in the sample, which affects only what each pass has
    to count.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(sampled)) == 0).drop("doc_id")
    texts = texts.drop("doc_id")
    proposed, likely = _frequent(sample, _Marks(), PROPOSED, max(PROPOSED, 2 * SUPPORT // sampled))
    frequent, = _frequent(texts, _Marks(proposed, likely=likely), SUPPORT)
    marks = _Marks(proposed, frequent | likely)
    return written(_each(texts, _spelled, marks, "lang string, phrase string, n long")
                   .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                   .where((F.col("n") >= SUPPORT) | F.col("phrase").isNull()), "phrases")


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, listed: int = LISTED, sampled: int = SAMPLED) -> DataFrame:
    """The phrases of two to four words that best hold together, for each language.

    A phrase is cut in two wherever that is possible.  A cut scores
    floor(2,000,000 * a / (l + r)), where ``a``, ``l`` and ``r`` count the
    phrase, its first part and the rest; the lowest score counts, of equal ones
    that of the earliest cut.  A phrase inside a longer one that is at least
    80% as frequent is dropped.  Returns lang, rank, phrase, a, l, r, n (all
    words of the language) and score for the first ``listed`` of each language:
    by score, then by ``a``, both descending, then by phrase.  ``docs`` is as for
    ``frequent_phrases``; a table without words gives no rows.
    """
    found = frequent_phrases(docs, sampled)
    parts = found.where("phrase IS NOT NULL")
    phrases = (parts.withColumn("words", F.split("phrase", " ")).withColumn("length", F.size("words"))
               .where("length > 1"))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words",
                          F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("first"),
        _part(F.col("cut") + 1, F.size("words")).alias("rest"))
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut")))
    inside = (phrases.where("length > 2")
              .select("lang", "n", "words", "length", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
              .select("lang", "n", "words", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("at"))
              .groupBy("lang", _part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer")))
    covered = F.expr(f"CAST(100 AS DECIMAL(20, 0)) * longer >= CAST({COVERED} AS DECIMAL(20, 0)) * a")
    kept = scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # Each language is ranked in parts first, so that its last task gets few rows.
    apart = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(apart)).where(F.col("rank") <= listed)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = found.where("phrase IS NULL").select("lang", "n")
    return best.where(F.col("rank") <= listed).join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The collocations of each language of ``documents``."""
    return collocations(read_table(spark, tables, "documents"))
