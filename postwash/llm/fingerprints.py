"""Document fingerprints that add up: a homomorphic hash of the paragraphs.

Every paragraph has a wide vector, and a document's fingerprint is the sum of
its paragraphs' vectors, each part modulo a power of two.  The order of the
paragraphs doesn't matter, and a paragraph is added or removed by adding or
subtracting its vector, without the rest of the text.

The first eight parts are 64-bit hashes of the whole paragraph: they tell
different texts apart.  The others count the paragraph's runs of three words,
each with a sign in one of 256 parts of 32 bits, more than any text can fill.
Differences between two sums show how much of the texts is shared, also within
paragraphs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwash.llm import shingles as sh
from postwash.sources.tables import read_table

PARTS = 256
_EXACT = 64


class Fingerprints:
    """Computes fingerprints; remembers the vectors of paragraphs it met lately."""

    def __init__(self, most: int = 2_000):
        self.words = sh.WordHashes()
        self.vectors: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.most = most

    def paragraph(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = self.vectors.get(text)
        if found is None:
            if len(self.vectors) >= self.most:
                self.vectors.clear()
            data = text.encode("utf-8", "surrogatepass")
            exact = np.frombuffer(blake2b(data, digest_size=_EXACT).digest(), "<u8")
            runs = sh.rolling(sh.hash_words(sh.words(data), self.words), 3)
            part = (runs >> np.uint64(1)).astype(np.int64) % PARTS + PARTS * (runs & np.uint64(1)).astype(np.int64)
            counts = np.bincount(part, minlength=2 * PARTS)
            found = self.vectors[text] = exact, (counts[:PARTS] - counts[PARTS:]).astype(np.uint32)
        return found

    def of(self, text: str) -> bytes:
        exact, alike = np.zeros(_EXACT // 8, np.uint64), np.zeros(PARTS, np.uint32)
        for paragraph in text.split("\n"):
            whole, runs = self.paragraph(paragraph)
            exact = exact + whole
            alike = alike + runs
        return exact.astype("<u8").tobytes() + alike.astype("<u4").tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """How much two fingerprinted texts share: 1 for equal ones, near 0 for unrelated ones."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(f, "<u4", offset=_EXACT) for f in (a, b))
    apart, x, y = (v.view("<i4").astype(np.float64) for v in (x - y, x, y))
    size = (x @ x) + (y @ y)
    return float(min(1.0, max(0.0, 1 - (apart @ apart) / size))) if size else 0.0


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) dealt to parts by descending doc_id, each with the document after it.

    Parts are ranges of doc_id.  A part's first document is also sent, with
    ``ahead`` true, to the part before, the very first one to the last part; so
    every document meets the next one without a sort of all texts in one task.
    Rows without a doc_id come last; equal doc_ids are ordered by their text's hash.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 8 * tasks  # several for each task, so that tasks even out
    ranges = (docs.select("doc_id").repartitionByRange(parts, F.col("doc_id").desc_nulls_last())
              .groupBy(F.spark_partition_id().alias("part"))
              .agg(F.max("doc_id").alias("top"), F.count(F.lit(1)).alias("n")))
    ranges = ranges.withColumn("part", F.row_number().over(Window.orderBy("part")) - 1)
    tops = [row.top for row in ranges.orderBy("part").collect()]
    first = F.array(*(F.lit(top) for top in tops)) if tops else F.array(F.lit(0))
    last = len(tops) - 1
    part = F.when(F.col("doc_id").isNull(), F.lit(last)).otherwise(
        F.size(F.filter(first, lambda top: top.isNotNull() & (top >= F.col("doc_id")))) - 1)
    placed = docs.select("doc_id", "text", part.alias("part"), F.xxhash64("text").alias("mark"))
    leads = F.col("doc_id").eqNullSafe(F.element_at(first, F.col("part") + 1))
    before = F.when(F.col("part") == 0, F.lit(last)).otherwise(F.col("part") - 1)
    here, there = (F.struct(p.alias("part"), F.lit(a).alias("ahead")) for p, a in
                   ((F.col("part"), False), (before, True)))
    return (placed.withColumn("to", F.explode(F.when(leads, F.array(here, there)).otherwise(F.array(here))))
            .select(F.col("to.part").alias("part"), F.col("to.ahead").alias("ahead"), "doc_id", "mark", "text")
            .repartition(tasks, "part")
            .sortWithinPartitions("part", "ahead", F.col("doc_id").desc_nulls_last(), "mark"))


def _compared(batches: Iterable[pa.RecordBatch], names: list[str], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each document and of its edited text; rows come from ``in_order``."""
    prints = Fingerprints()

    def rows() -> Iterator[tuple]:
        held = None
        for batch in batches:
            for part, ahead, doc_id, text in zip(*(batch.column(c).to_pylist()
                                                   for c in ("part", "ahead", "doc_id", "text"))):
                text = text or ""
                now = part, ahead, doc_id, text, prints.of(text)
                if held and held[0] == part and not held[1]:
                    yield held[2], *edited(held[3], held[4], text, now[4])
                held = now

    def edited(text: str, own: bytes, after: str, following: bytes) -> tuple:
        cut = len(text) // 3
        changed = text[:len(text) - cut] + after[:cut]
        print_ = prints.of(changed)
        return (len(text), sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), own.hex(),
                print_.hex(), likeness(own, print_), likeness(own, following))

    kinds = [kind, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    pending: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*pending)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for row in rows():
        pending.append(row)
        if len(pending) == 2_000:
            yield batch()
            pending.clear()
    yield batch()


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and of edited texts, with their likeness.

    ``docs`` has doc_id and text; a null text counts as empty.  The edited text
    has its last third replaced by the beginning of the next document in
    descending doc_id; after the last comes the first.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint (hexadecimal), near_edited
    and near_next (likeness of the document to its edited text and to the next
    document).  A single document is its own next one.
    """
    schema = docs.select("doc_id").schema.add("n_chars", "long")
    for name in ("edited_sha256", "fingerprint", "edited_fingerprint"):
        schema = schema.add(name, "string")
    schema = schema.add("near_edited", "double").add("near_next", "double")
    kind = docs.select("doc_id").limit(0).toArrow().schema.field(0).type
    return in_order(docs.select("doc_id", "text")).mapInArrow(
        lambda batches: _compared(batches, schema.names, kind), schema)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every text of ``documents`` and of its edited text."""
    return compare_edits(read_table(spark, tables, "documents"))
