"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from postwash.llm import spelling


def apart(a: str, b: str) -> int:
    """Edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute(texts):
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run)
                    for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: k for w, k in found.items() if k >= 2 and len(w) >= 7}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and apart(v, w) == 1] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def changed(rng, word):
    at, letter = rng.randrange(len(word)), rng.choice("abeézÀ")
    return rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])


@pytest.mark.parametrize("alphabet", ["abcdefghijklmnopqrstuvwxyz", "ab", "aéÉÿ"])
def test_equals_all_pairs(documents, alphabet):
    rng = random.Random(alphabet)
    said = []
    for _ in range(40):
        word = "".join(rng.choices(alphabet, k=rng.randint(6, 12)))
        for times in (400, 30, 2):  # a chain of forms
            said += [word] * rng.choice([1, times])
            said += [changed(rng, word)] * rng.randint(1, 3)
            word = changed(rng, word)
    said += ["a" * 300] * 2 + ["a" * 301] * 30 + ["A" * 299, "a" * 299]
    rng.shuffle(said)
    texts = [" ".join(said[i:i + 50]) for i in range(0, len(said), 50)]
    texts += [None, "", "Banana-banana's banânas, BANANAS\nbananas 水bananas7bananas", "×÷×÷×÷× ×÷×÷×÷×"]
    assert {tuple(row) for row in spelling.spelling_variants(documents(texts)).collect()} == brute(texts)


def test_odd_and_empty_tables(odd_documents):
    found = [tuple(row) for row in spelling.spelling_variants(odd_documents).collect()]
    texts = [row.text for row in odd_documents.collect()]
    assert len(found) == len(set(found)) and {row[0] for row in found} == {row[0] for row in brute(texts[:0])} | {
        word for word, n in Counter(w.decode("latin-1") for t in texts for w in spelling.words(t)).items()
        if n >= 2 and len(word) >= 7}
    assert spelling.spelling_variants(odd_documents.limit(0)).count() == 0
