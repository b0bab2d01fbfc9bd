"""Spelling variants: words one letter apart, found in a trie of letter counts.

The letters fall into sixteen groups, and a word is known by how many letters it
has of each.  Words that differ by one inserted, deleted or replaced letter have
the same counts but for one surplus and one deficit at most.

The words are arranged in a trie by successive counts.  Spark deals the first
eight levels out: a word goes to the key of its counts, and to the key with one
letter less for each group it has.  Two near words meet at exactly one key,
having spent as much of the budget as the key tells.  Tasks arrange the words of
a key by the other eight counts and search both tries depth first with what is
left of the budget.  Words whose leaves are within it are compared letter by
letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwash.session import written

#: Shortest words that are compared, and how often they must occur.
LENGTH, OCCURRENCES = 7, 2
#: A form occurs at least so many times as often as its variant.
RATIO = 10
GROUPS, DEALT = 16, 8
#: Letters by how common they are in European languages; they take turns in the groups.
_COMMON = b"etaoinsrhldcumfpgwybvkxjqz"
_GROUP = np.array([(_COMMON.index(c) if c in _COMMON else c) % GROUPS for c in range(256)])
#: A key is the sum of the dealt counts times these.
_FACTORS = np.random.default_rng(11).integers(1, 2**62, DEALT, dtype=np.int64)
#: Bytes of Latin-1 text that belong to no word become spaces.
_LETTERS = bytes(c if c >= 0xC0 or chr(c).isascii() and chr(c).isalpha() else 0x20 for c in range(256))
#: Words that a task counts before it passes the counts on.
COUNTED = 500_000


def words(text: str | None) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").lower().translate(_LETTERS).split()


def _strings(values: Iterable[bytes]) -> pa.Array:
    return pa.array([value.decode("latin-1") for value in values], pa.string())


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) of the texts; a word can come more than once."""
    found: Counter[bytes] = Counter()

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([_strings(found), pa.array(found.values(), pa.int64())], ["word", "n"])

    for texts in batches:
        for text in texts.column(0):
            found.update(word for word in words(text.as_py()) if len(word) >= LENGTH)
            if len(found) >= COUNTED:
                yield batch()
                found.clear()
    yield batch()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of the words with at least ``LENGTH`` letters and ``OCCURRENCES`` occurrences in ``text``."""
    return (docs.select("text").mapInArrow(_counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES))


def _dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, spent, word, n, rest): a row for a word's own key and for each group it has a letter of.

    ``spent`` is 0, or the place of the group that lacks a letter from 1;
    ``rest`` has the counts that are not dealt, a byte each.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        spelled = [word.encode("latin-1") for word in batch.column("word").to_pylist()]
        owner = np.repeat(np.arange(len(spelled)), [len(word) for word in spelled])
        letters = _GROUP[np.frombuffer(b"".join(spelled), np.uint8)]
        counts = np.bincount(owner * GROUPS + letters, minlength=len(spelled) * GROUPS).reshape(-1, GROUPS)
        rest = pa.array([row.tobytes() for row in np.minimum(counts[:, DEALT:], 255).astype(np.uint8)], pa.binary())
        keys = counts[:, :DEALT] @ _FACTORS
        whole = pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(np.zeros(len(keys), np.int8)), batch.column("word"), batch.column("n"), rest],
            ["key", "spent", "word", "n", "rest"])
        yield whole
        for group in range(DEALT):
            having = np.flatnonzero(counts[:, group])
            rows = whole.take(pa.array(having))
            yield (rows.set_column(0, "key", pa.array(keys[having] - _FACTORS[group]))
                   .set_column(1, "spent", pa.array(np.full(len(having), group + 1, np.int8))))


def _one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _trie(rows: Iterable[tuple]) -> dict:
    """Nested by successive counts; a leaf lists (word, n) by first and by last letters.

    A word one letter apart has the same first three letters or the same last three.
    """
    root: dict = {}
    for *_, word, n, rest in rows:
        node = root
        for count in rest:
            node = node.setdefault(count, {})
        node.setdefault(word[:3], []).append((word, n))
        node.setdefault("-" + word[-3:], []).append((word, n))
    return root


def _near(a: dict, b: dict, surplus: int, deficit: int, depth: int = GROUPS - DEALT) -> Iterator[tuple]:
    """Pairs of (word, n) in ``a`` and ``b`` that are one letter apart.

    ``surplus`` and ``deficit`` tell how many letters more, or less, ``b`` may still have.
    """
    if not depth:
        for ends, some in a.items():
            for one in some:
                for other in b.get(ends, ()):
                    if _one_apart(one[0], other[0]) and not (ends[0] == "-" and one[0][:3] == other[0][:3]):
                        yield one, other
        return
    for count, node in a.items():
        if count in b:
            yield from _near(node, b[count], surplus, deficit, depth - 1)
        if surplus and count + 1 in b:
            yield from _near(node, b[count + 1], 0, deficit, depth - 1)
        if deficit and count - 1 in b:
            yield from _near(node, b[count - 1], surplus, 0, depth - 1)


def _met(rows: list[tuple]) -> Iterator[tuple]:
    """(word, near word, its n) of the words that meet at one key, both ways round."""
    tries = {spent: _trie(some) for spent, some in groupby(rows, key=lambda row: row[1])}
    whole = tries.pop(0, None)
    if whole:
        yield from ((one, *other) for (one, _), other in _near(whole, whole, 1, 1))
    for spent, trie in tries.items():
        # Words here have one letter more than the key tells, which is the surplus.
        pairs = _near(whole, trie, 0, 1) if whole else ()
        for one, other in [*pairs, *(pair for later, more in tries.items() if later > spent
                                     for pair in _near(trie, more, 0, 0))]:
            yield one[0], *other
            yield other[0], *one


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n); the rows come sorted by key and spent."""
    pending: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*pending) if pending else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])

    rows = (row for rows in batches for row in zip(*(column.to_pylist() for column in rows.columns)))
    for _, group in groupby(rows, key=lambda row: row[0]):
        if len(members := list(group)) > 1:
            pending += _met(members)
        if len(pending) > 20_000:
            yield batch()
            pending.clear()
    yield batch()


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n): each pair of words one letter apart, both ways round.

    ``counts`` has distinct words of Latin-1 letters, at least seven long, and their ``n``.
    """
    return (counts.select("word", "n").mapInArrow(_dealt, "key long, spent byte, word string, n long, rest binary")
            .repartition("key").sortWithinPartitions("key", "spent")
            .mapInArrow(_links, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form reached from each word with a ``form``.

    Each round doubles the steps taken, and forms are ten times as frequent as
    their variants, so there are five rounds at most.
    """
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of ``text`` with the form that each is a variant of.

    Returns word, form (the most frequent of its near words if that is at least
    ten times as frequent; of equal ones the smallest), root (the last form
    reached from form to form, or the word itself), n, n_near (how many near
    words it has) and form_n.  Near words are one inserted, deleted or replaced
    letter apart.  Null and empty texts have no words; repeated rows count as
    often as they occur.  Other columns are ignored.
    """
    counts = written(word_counts(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = written(near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")), "near")
    known = counts.join(near, "word", "left")
    frequent = -F.col("best.less") >= RATIO * F.col("n")
    forms = known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(frequent, F.col("best.near")).alias("form"),
                         F.when(frequent, -F.col("best.less")).alias("form_n"))
    roots = _roots(forms.where(F.col("form").isNotNull()))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
