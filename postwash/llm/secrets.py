"""Secrets in texts: credential formats, and random strings by token efficiency.

A tokenizer's vocabulary holds what people write, so words and names take few
tokens and random strings take many.  A long run of letters and digits with few
characters per token is taken for a secret, unless it is a known kind of digest
or identifier.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwash.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How texts are split before byte pairs are merged, as the vocabulary expects.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Random strings of 20 characters or more have up to about 1.7 characters per token, prose
#: and names over 2.
CHARACTERS_PER_TOKEN = 1.9
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
_UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Words before a digest that say what it is.
_DIGEST = re.compile(r"(?:md5|sha-?\d+|commit|checksum|digest|etag|integrity|revision)[\"']?\s*[:=-]?\s*[\"']?$",
                     re.ASCII | re.IGNORECASE)

Span = tuple[int, int, int]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find(text: str, vocabulary: str) -> list[Span]:
    """(start, place in ``KINDS``, end) of each secret in a text, in order.

    Random strings that touch a span of another kind are not repeated.  Runs under
    20 characters have too few tokens to judge, and runs without a digit or without
    a letter are taken for names and numbers.
    """
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known, reach = sorted(found, reverse=True), 0
    for m in _RUN.finditer(text):
        while known and known[-1][0] < m.end():
            reach = max(reach, known.pop()[2])
        run = m[0]
        if (not _MIXED.match(run) or _UUID.fullmatch(run)
                or reach > m.start()
                or _DIGEST.search(text, max(0, m.start() - 24), m.start())):
            continue
        if len(run) <= CHARACTERS_PER_TOKEN * len(_tokenizer(vocabulary).encode_ordinary(run)):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _reports(batches: Iterable[pa.RecordBatch], vocabulary: str | None) -> Iterator[pa.RecordBatch]:
    path = _vocabulary(vocabulary)
    for batch in batches:
        spans = [find(text.as_py() or "", path) for text in batch.column(1)]
        base = [[s for s in row if s[1] < 3] for row in spans]
        counts = [pa.array([sum(s[1] == kind for s in row) for row in spans], pa.int64())
                  for kind in range(3)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *counts,
             pa.array([sha256(_joined(row).encode()).hexdigest() for row in base], pa.string()),
             pa.array([_joined(row) for row in spans], pa.string())],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def secrets(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The secrets of each row of ``docs``: counts and spans.

    ``docs`` has doc_id and text; a null text counts as empty.  ``spans`` lists
    kind:start:end in code points, in order; ``base_sha256`` is the digest of
    the same list without random strings.  ``vocabulary`` is the path of a
    token file on the executors, by default one in the folder TOKENIZER_DIR.
    """
    schema = docs.select("doc_id").schema
    for name in ("n_assign", "n_access", "n_hex"):
        schema = schema.add(name, "long")
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _reports(batches, vocabulary),
        schema.add("base_sha256", "string").add("spans", "string"))


def redact(docs: DataFrame, vocabulary: str | None = None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Overlapping spans are replaced by one mark.  A column ``n_chars`` follows the text.
    """
    def clean(text: str | None, path: str) -> str | None:
        if not text or not (spans := find(text, path)):
            return text
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = _vocabulary(vocabulary)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([clean(text.as_py(), path) for text in batch.column(at)],
                             batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    cleaned = docs.mapInArrow(rows, docs.schema)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))
    return cleaned


def secret_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets of every text of ``documents``."""
    return secrets(read_table(spark, tables, "documents"))
