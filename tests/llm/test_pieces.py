"""SentencePiece columns against the library applied to whole texts."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from postwash.llm import pieces

TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  b ", "\n\n a\tb\r\n", "▁", "a▁b ▁", "<s> </s> <unk>",
         "naïve \U0001f600‍\U0001f600 你好世界", "nul\x00in a word", "é   x", "x" * 5000, " " * 5000]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


def _texts():
    rng = random.Random(1)
    return TEXTS + ["".join(rng.choices(["the", "ing", " ", " ", "  ", "\n", ".", "é", "水", "Zq", "7"], k=rng.randint(1, 60)))
                    for _ in range(500)]


def test_ids_and_texts_equal_the_library(documents, processor):
    texts = _texts()
    found = documents(texts).select(
        "doc_id", pieces.encode("text").alias("ids")).withColumn("text", pieces.decode("ids")).orderBy("doc_id").collect()
    for text, row in zip(texts, found, strict=True):
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        assert row.ids == ids
        assert row.text == processor.decode(ids)


def test_a_full_table_starts_anew(processor):
    words = pieces.MarkedWords(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), most=5)
    for text in _texts():
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(words.encode(text or ""), "<i4").tolist() == ids


def test_digests(odd_documents, processor):
    rows = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in pieces.tokenized(odd_documents).collect()}
    expected = set()
    for row in odd_documents.collect():
        ids = processor.encode(row.text or "", add_bos=True, add_eos=True)
        expected.add((row.doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                      sha256(processor.decode(ids).encode()).hexdigest()))
    assert rows == expected
    assert pieces.tokenized(odd_documents).count() == odd_documents.count()
    assert pieces.tokenized(odd_documents.limit(0)).count() == 0
