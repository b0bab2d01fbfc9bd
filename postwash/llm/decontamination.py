"""Benchmark items that leaked into documents, found by greedy string tiling.

A document and an item share seeds, runs of five words with the same rolling
hash.  Seeds that follow one another form matches; the longest match is marked
in both texts, again and again, until none of at least five unmarked words is
left.  The share of the item's words that the marked tiles cover tells a leak,
also where its passages stand in another order.

Documents are read in one pass for each block of the benchmark.  A block is
bounded by its words, and benchmarks rarely fill one, so documents are never
shuffled or joined with one another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heapify, heappop, heappush
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postwash.llm import shingles as sh
from postwash.sources.tables import read_table

#: Words of the shortest tile.
TILE = 5
#: Share of an item's words that tiles must cover.
COVERED = 0.75
#: Words of the benchmark that one pass over the documents looks for.
BLOCK = 1_000_000

Item = tuple[Any, list[bytes]]


def blocks(benchmark: DataFrame, tile: int = TILE, size: int = BLOCK) -> Iterator[list[Item]]:
    """The items with at least ``tile`` words, in lists of about ``size`` words."""
    block, held = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        tokens = sh.words(text)
        if len(tokens) < tile:
            continue
        if block and held + len(tokens) > size:
            yield block
            block, held = [], 0
        block.append((item, tokens))
        held += len(tokens)
    if block:
        yield block


def tiles(seeds: Iterable[tuple[int, int]], tile: int = TILE) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in item, place in document, words) from shared seeds.

    ``seeds`` are pairs of places from which ``tile`` words agree.
    """
    runs: list[tuple[int, int, int]] = []
    for shift, i in sorted((j - i, i) for i, j in set(seeds)):
        if runs and runs[-1][1] - runs[-1][0] == shift and runs[-1][0] + runs[-1][2] - tile + 1 == i:
            runs[-1] = (*runs[-1][:2], runs[-1][2] + 1)
        else:
            runs.append((i, i + shift, tile))
    heap = [(-n, i, j) for i, j, n in runs]
    heapify(heap)
    in_item, in_document, marked = set(), set(), []
    while heap:
        n, i, j = heappop(heap)
        free = [k for k in range(-n) if i + k not in in_item and j + k not in in_document]
        if len(free) == -n:
            marked.append((i, j, -n))
            in_item.update(range(i, i - n))
            in_document.update(range(j, j - n))
            continue
        start = 0
        for end in range(1, len(free) + 1):
            if end == len(free) or free[end] != free[end - 1] + 1:
                if end - start >= tile:
                    heappush(heap, (start - end, i + free[start], j + free[start]))
                start = end
    return marked


class _Searcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[Item], tile: int, covered: float):
        self.items, self.tile, self.covered = items, tile, covered
        self.known = sh.WordHashes()
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, tokens) in enumerate(items):
            for i, seed in enumerate(sh.rolling(sh.hash_words(tokens, self.known), tile).tolist()):
                self.places[seed].append((number, i))
        self.seeds = np.array(sorted(self.places), np.uint64)

    def find(self, text: str | None) -> Iterator[tuple[Any, int, int, int]]:
        """(item, its words, covered words, tiles) of each item that leaked into the text."""
        tokens = sh.words(text)
        if len(tokens) < self.tile:
            return
        hashes = sh.rolling(sh.hash_words(tokens, self.known), self.tile)
        near = np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)
        shared = defaultdict(list)
        for j in np.flatnonzero(self.seeds[near] == hashes).tolist():
            for number, i in self.places[int(hashes[j])]:
                shared[number].append((i, j))
        for number, pairs in shared.items():
            item, words = self.items[number][0], len(self.items[number][1])
            if self.tile * len({i for i, _ in pairs}) < self.covered * words:
                continue
            found = tiles(pairs, self.tile)
            total = sum(n for *_, n in found)
            if total >= self.covered * words:
                yield item, words, total, len(found)


def _leaks(batches: Iterable[pa.RecordBatch], searcher: _Searcher, names: list[str],
           kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """A row for each (doc_id, text) and item that leaked into it."""
    for batch in batches:
        rows = [(row, *leak) for row, text in enumerate(batch.column(1)) for leak in searcher.find(text.as_py())]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], kind),
             *(pa.array(c, pa.int64()) for c in columns[2:])], names)


def _clean(batches: Iterable[pa.RecordBatch], searcher: _Searcher) -> Iterator[pa.RecordBatch]:
    """The rows into whose text no item leaked."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        yield batch.filter(pa.array([next(searcher.find(text.as_py()), None) is None for text in texts], pa.bool_()))


def leaks(docs: DataFrame, benchmark: DataFrame, tile: int = TILE, covered: float = COVERED) -> DataFrame:
    """A row for each document and benchmark item that leaked into it.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text.  Returns
    doc_id, item_id, item_words, covered_words and tiles.  Null texts and texts
    of fewer than ``tile`` words match nothing, on either side; repeated rows
    are reported each.
    """
    spark = docs.sparkSession
    schema = docs.select("doc_id").schema.add(benchmark.schema["item_id"])
    for name in ("item_words", "covered_words", "tiles"):
        schema = schema.add(name, "long")
    kind = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type

    def search(items: list[Item]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)
        return docs.select("doc_id", "text").mapInArrow(
            lambda batches: _leaks(batches, _Searcher(shared.value, tile, covered), schema.names, kind), schema)

    found = [search(block) for block in blocks(benchmark, tile)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, tile: int = TILE, covered: float = COVERED) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; all columns stay.

    Rows are judged where they are read, and never shuffled.
    """
    for block in blocks(benchmark, tile):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        docs = docs.mapInArrow(
            lambda batches, shared=shared: _clean(batches, _Searcher(shared.value, tile, covered)), docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Items of ``benchmark`` that leaked into ``documents``."""
    return leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
