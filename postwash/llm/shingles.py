"""Words and word shingles of texts as numpy hashes, for use inside Arrow batches.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
Hashes depend on the bytes alone, so every Python worker agrees on them.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """word -> 63-bit hash; forgets everything when it holds ``most`` words."""

    def __init__(self, most: int = 400_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little") >> 1
        self[word] = value
        return value


def words(text: str | bytes | None) -> list[bytes]:
    """The words of a text; a null text has none."""
    if text is None:
        return []
    data = text if isinstance(text, bytes) else text.encode("utf-8", "surrogatepass")
    return data.lower().split()


def hash_words(tokens: list[bytes], known: WordHashes) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread uint64 values over all 64 bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words.

    A text with fewer words gives one hash of the whole sequence, and no words
    give no hash.
    """
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    count = len(hashes) - length + 1
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * _MULTIPLIER + hashes[i:i + count]
    return mix(total + np.uint64(length))


def shingle_set(text: str | bytes | None, known: WordHashes, length: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(rolling(hash_words(words(text), known), length))
