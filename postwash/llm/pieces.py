"""SentencePiece ids of texts, and texts of ids, as column expressions.

Where no piece of a vocabulary crosses the mark that stands for a space, each
marked word is segmented on its own.  A task therefore keeps a table of the
distinct marked words it has met: each is segmented once, and the ids of a text
are those of its words, joined by position.  Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from postwash.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: What stands for a space in pieces.
MARK = "▁"
#: Marked words that a task's table holds before it starts anew.
TABLE = 200_000
_MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
_CROSSING = re.compile(f"[^{MARK}]{MARK}")


def _ids(values: list[int]) -> bytes:
    return np.array(values, "<i4").tobytes()


class MarkedWords:
    """A table of marked words with their ids, as little-endian 32-bit integers."""

    def __init__(self, path: str, most: int = TABLE):
        self.processor, self.most, self.table = SentencePieceProcessor(model_file=path), most, {}
        model = sentencepiece_model_pb2.ModelProto.FromString(self.processor.serialized_model_proto())
        rules = model.normalizer_spec
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or model.trainer_spec.treat_whitespace_as_suffix
                or any(_CROSSING.search(piece.piece) for piece in model.pieces)):
            raise ValueError(f"{path} changes texts, or has pieces that cross spaces")

    def _add(self, words: set[str]) -> None:
        """Segment words.  The processor puts the first mark before each by itself."""
        words = list(words)
        for word, ids in zip(words, self.processor.encode([word[1:] for word in words], num_threads=1)):
            self.table[word] = _ids(ids)
        if MARK in words:  # a space at the end of a text: the processor takes "" for no text at all
            self.table[MARK] = _ids([self.processor.piece_to_id(MARK)])

    def encode(self, text: str) -> bytes:
        """The ids of a text between the begin and the end id."""
        words = _MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else []
        distinct = set(words)
        new = {word for word in distinct if word not in self.table}
        if new and len(self.table) + len(new) > self.most:
            self.table.clear()
            new = distinct
        if new:
            self._add(new)
        ends = _ids([self.processor.bos_id()]), _ids([self.processor.eos_id()])
        return ends[0] + b"".join(map(self.table.__getitem__, words)) + ends[1]


@lru_cache(maxsize=2)
def _marked_words(path: str) -> MarkedWords:
    return MarkedWords(path)


def _path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _lists(array: pa.Array) -> Iterator[np.ndarray]:
    """The rows of a list column as numpy arrays; null rows are empty."""
    values, offsets = array.values.to_numpy(zero_copy_only=False), array.offsets.to_numpy()
    return (values[begin:end] for begin, end in zip(offsets, offsets[1:]))


def encode(text: Column | str, model: str | None = None) -> Column:
    """The ids of a text as an array of int, with begin and end ids.

    A null text counts as empty: it has those two ids alone.  ``model`` is the
    path of a SentencePiece model on the executors, by default one in the folder
    TOKENIZER_DIR.  A model that rewrites texts before it segments them, or whose
    pieces cross spaces, is refused.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _marked_words(_path(model))
        for batch in texts:
            found = [words.encode(text.as_py() or "") for text in batch]
            offsets = np.cumsum([0, *(len(row) // 4 for row in found)], dtype=np.int64)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(found), "<i4")))
    return ids(text)


def decode(ids: Column | str, model: str | None = None) -> Column:
    """The text of an array of ids; begin and end ids add nothing, and null gives an empty text."""
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = _marked_words(_path(model)).processor
        for batch in batches:
            yield pa.array([processor.decode(row.tolist()) for row in _lists(batch)], pa.string())
    return texts(ids)


def _digests(batches: Iterable[pa.RecordBatch], model: str | None) -> Iterator[pa.RecordBatch]:
    words = _marked_words(_path(model))
    for batch in batches:
        rows = []
        for text in batch.column(1):
            ids = words.encode(text.as_py() or "")
            decoded = words.processor.decode(np.frombuffer(ids, "<i4").tolist())
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded.encode()).hexdigest()))
        n, coded, decoded = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def tokenized(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Digests of the ids of every row of ``docs``, and of the text that they give back.

    ``docs`` has doc_id and text; other columns are ignored, and repeated rows are
    repeated.  ``ids_sha256`` is over little-endian unsigned 32-bit integers,
    ``decoded_sha256`` over UTF-8.  Only digests leave a task, so that texts and ids
    need room one by one.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _digests(batches, model),
        docs.select("doc_id").schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string"))


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of every text of ``documents`` and back, as digests."""
    return tokenized(read_table(spark, tables, "documents"))
