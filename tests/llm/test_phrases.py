"""Collocations against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postwash.llm import phrases


def brute(rows, support=30, listed=2000):
    """(lang, rank, phrase, a, l, r, n, score) from (lang, text) rows."""
    counts, total = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        kept = []
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        covered = Counter()
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i:i + k]] = max(covered[p[i:i + k]], a)
        for p, a in often.items():
            if 100 * covered[p] >= 80 * a:
                continue
            score, _, l, r = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                 for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, total[lang], -score)
                   for i, (score, a, p, l, r) in enumerate(sorted(kept)[:listed], 1)]
    return sorted(result)


def made_up(rng):
    common = [" ".join(rng.choices("abcdef", k=rng.randint(2, 6))) for _ in range(8)]
    rows = []
    for _ in range(300):
        words = [rng.choice([*common, *"ABCdefgh", "é", "水", "\n", ", ", " . ", "\t", "\x00x", "x y x y x y"])
                 for _ in range(rng.randint(0, 30))]
        rows.append((rng.choice(["en", "de", None, "und"]), " ".join(words)))
    return rows + [("en", None), ("fr", ""), ("fr", " \t "), ("en", ",")]


@pytest.mark.parametrize("sampled", [1, 8, 10**9])
def test_equals_all_counts_whatever_the_sample(spark, sampled):
    """One document in a billion leaves the sample empty: the passes must find everything."""
    rows = made_up(random.Random(2))
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    found = phrases.collocations(docs.repartition(3), sampled=sampled)
    assert sorted(map(tuple, found.collect())) == brute(rows)
    few = phrases.collocations(docs, listed=3, sampled=sampled)
    assert sorted(map(tuple, few.collect())) == brute(rows, listed=3)


def test_tasks_that_count_in_steps(spark, monkeypatch):
    rows = made_up(random.Random(3))
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    monkeypatch.setattr(phrases, "WORDS", 50)
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == brute(rows)


def test_phrases_common_in_the_sample_are_only_counted_exactly(spark, monkeypatch):
    """Twenty copies in the sample make a phrase likely to be frequent, but it takes thirty."""
    ids = spark.range(2000).withColumn("sampled", F.expr("pmod(xxhash64(id), 8) = 0")).collect()
    sampled, others = ([row.id for row in ids if row.sampled == kind] for kind in (True, False))
    rows = [*[(i, "en", "only here") for i in sampled[:20]], *[(i, "en", "quite common") for i in sampled[20:60]],
            *[(i, "en", "never sampled") for i in others[:30]], *[(i, None, None) for i in others[30:32]]]
    passes, counted = [], phrases._frequent
    monkeypatch.setattr(phrases, "_frequent", lambda docs, marks, *least: passes.append((docs, marks)) or counted(docs, marks, *least))
    found = phrases.frequent_phrases(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert {(row.phrase, row.n) for row in found.where("phrase IS NOT NULL").collect()} == {
        ("quite", 40), ("common", 40), ("quite common", 40), ("never", 30), ("sampled", 30), ("never sampled", 30)}
    by_hash = phrases._each(passes[1][0], phrases._numbers, passes[1][1], "number long, n long")
    assert by_hash.agg(F.sum("n")).first()[0] == 60  # the words "never" and "sampled"


def test_odd_and_empty_tables(odd_documents):
    rows = [(row.lang, row.text) for row in odd_documents.collect()]
    assert sorted(map(tuple, phrases.collocations(odd_documents).collect())) == brute(rows)
    assert phrases.collocations(odd_documents.limit(0)).count() == 0
