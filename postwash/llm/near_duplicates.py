"""Near-duplicate documents by MinHash signatures in a multi-index.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  The steps:

1. Every distinct shingle set gets a signature of 32 b-bit minimum hashes.
2. Signatures are split into eight chunks of four.  By the pigeonhole principle,
   signatures that differ in at most 15 places have a chunk with at most one
   difference, so each chunk is indexed once for each place left out: all pairs
   within that distance share an entry.  A pair at similarity 0.75 shares none
   with a chance of 2 in 100,000, a closer pair with much less.
3. Within an entry, signatures that agree in at least 13 places are joined; in
   a very large one all are.
   Chains of these joins form clusters, which hold every true link.
4. Clusters are split into blocks of bounded size and the blocks compared in
   pairs, on full shingle sets; the links found give the final components.

No pair is shuffled: tasks emit at most one edge per member, enough to keep
linked texts connected.  Equal texts are one node throughout.  The comparisons
of step 4 grow with the square of a cluster of *different* texts that resemble
one another, spread over its blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwash.llm import shingles as sh
from postwash.operators.components import connected_components
from postwash.session import written
from postwash.sources.tables import read_table

CHUNKS, CHUNK = 8, 4
#: Places of two signatures that must agree; at similarity 0.75 fewer do once in 100,000 pairs.
AGREE = 13
#: Members of an index entry that are compared with one another; in a larger entry all
#: are joined to the first without a comparison.
ENTRY = 4096
#: Shingles of a cluster that one block holds.
BLOCK = 500_000
_FACTORS = (np.random.default_rng(7).integers(1, 2**63, CHUNKS * CHUNK, dtype=np.uint64)
            * np.uint64(2) + np.uint64(1))


def _identity(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketches(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, n, node, signature) of each (doc_id, text)."""
    known = sh.WordHashes()
    for batch in batches:
        n, nodes, signatures = [], [], []
        for text in batch.column(1):
            found = sh.shingle_set(text.as_py(), known, length)
            n.append(len(found))
            nodes.append(_identity(found) if len(found) else None)
            signatures.append(None if not len(found) else b"".join(
                ((found * factor) >> np.uint64(32)).min().astype("<u4").tobytes()
                for factor in _FACTORS))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(nodes, pa.binary()),
             pa.array(signatures, pa.binary())], ["doc_id", "n", "node", "signature"])


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(entry, node, n, low): a row for each chunk and place left out.

    ``low`` has the lowest byte of each minimum hash.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u4")
        values = values.reshape(batch.num_rows, CHUNKS * CHUNK).astype(np.uint64)
        low = pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary())
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK):
                entry = np.full(batch.num_rows, chunk * CHUNK + left_out, np.uint64)
                for place in range(CHUNK):
                    if place != left_out:
                        entry = sh.mix(entry + values[:, chunk * CHUNK + place] + np.uint64(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(entry.view(np.int64)), batch.column("node"), batch.column("n"), low],
                    ["entry", "node", "n", "low"])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _edges(pairs: Iterable[tuple[bytes, bytes]], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches (a, b) of the pairs."""
    pending: list[tuple[bytes, bytes]] = []

    def batch() -> pa.RecordBatch:
        a, b = zip(*pending) if pending else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())],
                                          ["a", "b"])

    for pair in pairs:
        pending.append(pair)
        if len(pending) >= size:
            yield batch()
            pending.clear()
    yield batch()


class _Forest:
    """Union-find over 0..n-1."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """True if i and j were apart."""
        i, j = self.root(i), self.root(j)
        self.parent[i] = j
        return i != j


def _alike(members: list[tuple]) -> Iterator[tuple[bytes, bytes]]:
    """Edges that join the members of one index entry whose signatures are near."""
    n = np.array([m[2] for m in members], np.int64)
    low = np.frombuffer(b"".join(m[3] for m in members), np.uint8).reshape(len(members), -1)
    forest = _Forest(len(members))
    for i in range(len(members) - 1):
        near = (low[i + 1:] == low[i]).sum(1) >= AGREE
        near &= (4 * n[i + 1:] >= 3 * n[i]) & (4 * n[i] >= 3 * n[i + 1:])
        for j in np.flatnonzero(near) + i + 1:
            if forest.join(i, int(j)):
                yield members[i][1], members[j][1]


def _clustered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges within each index entry; the rows come sorted by entry."""
    def pairs() -> Iterator[tuple[bytes, bytes]]:
        for _, rows in groupby(_rows(batches), key=lambda row: row[0]):
            members = list(islice(rows, ENTRY + 1))
            if len(members) > ENTRY:
                for member in chain(members[1:], rows):
                    yield members[0][1], member[1]
            elif len(members) > 1:
                yield from _alike(members)
    return _edges(pairs())


def _linked(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the pairs with 100 * common >= percent * union.

    ``sides`` has the block of each set; of two different blocks only the pairs
    across them are compared, since each block meets itself elsewhere.
    """
    n = np.array([len(s) for s in sets], np.int64)
    across = sides.min() != sides.max()
    owner = np.repeat(np.arange(len(sets)), n)
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    by_value = owner[np.argsort(place, kind="stable")]
    ends = np.cumsum(np.bincount(place, minlength=len(values)))
    starts = np.r_[0, ends[:-1]]
    forest, begin = _Forest(len(sets)), 0
    for i, size in enumerate(n):
        mine = place[begin:begin + size]
        begin += size
        mine = mine[ends[mine] - starts[mine] > 1]
        if not len(mine):
            continue
        common = np.bincount(np.concatenate([by_value[a:b] for a, b in zip(starts[mine], ends[mine])]),
                             minlength=len(sets))
        common[:i + 1] = 0
        if across:
            common[sides == sides[i]] = 0
        for j in np.flatnonzero(100 * common >= percent * (size + n - common)):
            if common[j] and forest.join(i, int(j)):
                yield i, int(j)


def _verified(batches: Iterable[pa.RecordBatch], length: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Edges between texts that are similar enough; rows come sorted by pair of blocks.

    The columns are cluster, low block, high block, own block, node, text.
    """
    known = sh.WordHashes()

    def pairs() -> Iterator[tuple[bytes, bytes]]:
        for _, rows in groupby(_rows(batches), key=lambda row: row[:3]):
            nodes, sides = {}, []
            for *_, side, node, text in rows:
                found = sh.shingle_set(text, known, length)
                if node not in nodes and _identity(found) == node:
                    nodes[node] = found
                    sides.append(side)
            if len(nodes) > 1:
                names = list(nodes)
                for i, j in _linked(list(nodes.values()), np.array(sides), percent):
                    yield names[i], names[j]
    return _edges(pairs())


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 75) -> DataFrame:
    """Components of documents linked by the similarity of their word shingles.

    ``docs`` has doc_id and text; other columns are ignored.  Returns a row for
    each input row: doc_id, n_shingles (the size of its set), component_id (the
    smallest doc_id in its component) and kept (whether that is its own).

    A text with fewer than ``length`` words has one shingle, its whole sequence.
    Null texts and texts without words have none and are linked with nothing.
    Rows that repeat a doc_id are separate documents under one name.  Rows
    without a doc_id take part; alone in a component they have no component_id
    and are kept.  ``percent`` is 75 or more: the index would miss links below.
    """
    if percent < 75:
        raise ValueError(f"percent must be 75 or more, not {percent}")
    sketches = written(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _sketches(batches, length),
        docs.select("doc_id").schema.add("n", "long").add("node", "binary").add("signature", "binary")),
        "sketches")
    nodes = sketches.where(F.col("n") > 0).groupBy("node").agg(
        F.min("doc_id").alias("holder"), F.max("n").alias("n"), F.max("signature").alias("signature"))
    near = (nodes.select("node", "n", "signature")
            .mapInArrow(_entries, "entry long, node binary, n long, low binary")
            .repartition("entry").sortWithinPartitions("entry", "node")
            .mapInArrow(_clustered, "a binary, b binary"))
    clusters = connected_components(near)
    members = nodes.drop("signature").join(clusters, "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = (members.join(blocks, "component").withColumn("side", side)
             .select("component", "holder", "node", "side",
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("component", F.least("side", "other").alias("low"),
                     F.greatest("side", "other").alias("high"), "side", "node", "holder"))
    texts = docs.select(F.col("doc_id").alias("holder"), "text")
    links = (tasks.join(texts, tasks["holder"].eqNullSafe(texts["holder"]))
             .select("component", "low", "high", "side", "node", "text")
             .repartition("component", "low", "high")
             .sortWithinPartitions("component", "low", "high", "node")
             .mapInArrow(lambda batches: _verified(batches, length, percent), "a binary, b binary"))
    linked = connected_components(links)
    named = sketches.select("doc_id", "n", "node").join(linked, "node", "left").select(
        "doc_id", "n", F.coalesce("component", "node").alias("component"))
    smallest = (named.where(F.col("component").isNotNull())
                .groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return named.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, length: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` without near duplicates: the smallest doc_id of each component stays.

    All columns are kept.  Of rows equal in doc_id and text one stays.
    """
    # Both steps need the rows of a document together, so its texts are shuffled once.
    key = "_document"
    while key in docs.columns:
        key += "_"
    kept = near_duplicates(docs, length, percent).where("kept").select(F.struct("doc_id").alias(key)).distinct()
    return (docs.withColumn(key, F.struct("doc_id")).join(kept, key, "left_semi")
            .dropDuplicates([key, "text"]).drop(key))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables, "documents"))
