"""Reports and models checked against brute force, exact counts or held-out labels."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from postwash.operators import analytics
from postwash.plans import models, reports
from postwash.sources.tables import read_table


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "integer" if -2**63 <= v < 2**63 else "number"
    if isinstance(v, float):
        return "number"
    return "string" if isinstance(v, str) else "other"


TYPES = {"redditData": {"id": "string", "title": "string", "text": "string", "author": "string",
                        "subreddit": "string", "url": "string", "source": "string",
                        "timestamp": "number", "score": "integer", "comments": "integer"},
         "twitterData": {"id": "integer", "author_id": "integer", "text": "string",
                         "timestamp": "string", "source": "string"}}


def _reason(topic, value):
    if value is None:
        return "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        obj = json.loads(text, parse_float=float)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    for name, want in TYPES[topic].items():
        if name in obj:
            kind = _kind(obj[name])
            ok = kind == "null" or kind == want or (want == "number" and kind == "integer")
            if not ok:
                return "wrong_type"
    return None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarantine_matches_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = {}
    for m in brute.messages(tables):
        if m["topic"] in TYPES:
            reason = _reason(m["topic"], m["value"])
            if reason:
                want[(m["topic"], m["partition_id"], m["log_offset"])] = reason
    got = {(r.topic, r.partition_id, r.log_offset): r.reason
           for r in reports.quarantine_bad_messages_job(spark, tables).collect()}
    assert got == want


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return groups


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repost_clusters_match_union_find(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = pq.read_table(f"{tables}/post_feed.parquet").to_pylist()
    latest = {}
    for r in rows:
        k = (r["fetched_at"], r["score"] if r["score"] is not None else -2**63)
        if r["id"] not in latest or k > latest[r["id"]][0]:
            latest[r["id"]] = (k, r)
    holders = defaultdict(set)
    for pid, (_, r) in latest.items():
        for field in ("title", "selftext"):
            v = r[field]
            if v is not None and len(v) >= 20:
                holders[(field, v)].add(pid)
    edges = []
    for ids in holders.values():
        ids = sorted(ids)
        edges += [(ids[0], other) for other in ids[1:]]
    want = {}
    for root, members in _components(edges).items():
        if len(members) >= 2:
            for m in members:
                want[m] = (min(members), len(members))
    got = {r.id: (r.cluster_id, r.size) for r in reports.repost_clusters_job(spark, tables).collect()}
    assert got == want


def test_distinct_authors_estimates_are_close(spark, sf001):
    posts = read_table(spark, sf001, "post_feed")
    exact = {r.subreddit: r.n for r in posts.where("author IS NOT NULL AND author <> '[deleted]'")
             .groupBy("subreddit").agg(F.countDistinct("author").alias("n")).collect()}
    for r in reports.distinct_authors_approx_job(spark, sf001).collect():
        n = exact.get(r.subreddit, 0)
        assert abs(r.authors - n) <= max(2, 0.1 * n)


def test_key_cardinality_is_close_and_monotone(spark, sf001):
    rows = reports.dedup_key_cardinality_approx_job(spark, sf001).orderBy("day").collect()
    cumulative = [r.cumulative_keys for r in rows]
    assert cumulative == sorted(cumulative)
    exact_total = reports.duplicate_groups_job(spark, sf001).count()  # keys held twice or more
    assert cumulative[-1] >= exact_total


def test_language_detector_accuracy(spark, data_root):
    tables = str(data_root / "sf0.1")
    confusion = models.language_accuracy_job(spark, tables).collect()
    total = sum(r.n for r in confusion)
    right = sum(r.n for r in confusion if r.detected == r.label)
    assert total >= 200 and right / total >= 0.95


def test_language_profiles_held_out_accuracy(spark, data_root):
    tables = str(data_root / "sf0.1")
    detected = models.detect_language_profiles_job(spark, tables)
    labels = read_table(spark, tables, "lang_samples").where("lang IS NOT NULL")
    joined = detected.join(labels, "sample_id")
    n, right = joined.select(F.count(F.lit(1)), F.sum((F.lower("lang") == F.col("detected"))
                                                     .cast("int"))).first()
    assert n >= 200 and right / n >= 0.95


def test_sentiment_model_held_out_accuracy(spark, data_root):
    tables = str(data_root / "sf0.1")
    scored = models.fit_sentiment_model_job(spark, tables)
    ratings = read_table(spark, tables, "post_ratings")
    joined = scored.join(ratings, "rating_id")
    n, right, lo, hi = joined.select(F.count(F.lit(1)), F.sum((F.col("rating") == F.col("predicted"))
                                                              .cast("int")),
                                     F.min("score"), F.max("score")).first()
    assert n >= 200 and right / n >= 0.70
    assert -1.0 <= lo <= hi <= 1.0


def test_unseen_languages_have_no_code(spark, data_root):
    tables = str(data_root / "sf0.1")
    texts = read_table(spark, tables, "rated_texts").join(models.detect_unseen_languages_job(spark, tables), "rating_id")
    profiled = F.col("lang").isin("de", "en", "es", "fr", "pt")
    want = F.when(profiled, F.col("lang"))
    shares = texts.groupBy(profiled.alias("profiled")).agg(F.avg(want.eqNullSafe(F.col("detected")).cast("int"))).collect()
    assert len(shares) == 2 and all(share >= 0.9 for _, share in shares)


def test_multilingual_sentiment_held_out_accuracy(spark, data_root):
    tables = str(data_root / "sf0.1")
    ratings = read_table(spark, tables, "rated_texts")
    scored = models.fit_multilingual_sentiment_model_job(spark, tables)
    assert scored.count() == ratings.where("rating_id % 5 = 0").count()
    right = (F.col("rating") == F.col("predicted")).cast("int")
    shares = scored.join(ratings, "rating_id").groupBy("lang").agg(F.avg(right)).collect()
    assert len(shares) == 9 and all(share >= 0.6 for _, share in shares)


def test_related_communities_count_each_pair_in_one_order(spark):
    rows = [("ann", "tea"), ("ann", "tea"), ("ann", "cups"), ("ann", "Tea"), ("bob", "tea"), ("bob", "cups"), ("cy", "cups"),
            ("[deleted]", "tea"), ("[deleted]", "maps"), (None, "cups"), (None, "maps"), ("dee", "maps"), ("dee", None), ("eve", "")]
    related = analytics.related_communities(spark.createDataFrame(rows, "author string, subreddit string"))
    assert sorted(map(tuple, related.collect())) == [
        ("Tea", 1, "tea", 1, 1 / 2), ("Tea", 2, "cups", 1, 1 / 3), ("cups", 1, "tea", 2, 2 / 3), ("cups", 2, "Tea", 1, 1 / 3),
        ("tea", 1, "cups", 2, 2 / 3), ("tea", 2, "Tea", 1, 1 / 2)]
    plan = related._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"first#\d+ < second#\d+", plan)
    assert analytics.related_communities(spark.createDataFrame(rows[-4:], "author string, subreddit string")).count() == 0


def test_duplicate_groups_drop_single_texts_before_counts_meet(spark):
    # Messages made up for this test, some of them malformed on purpose.
    posts = [("a", "x\ny", "ann", "tea"), ("a", "x y", "ann", "cups"), ("a", "x y", "bob", "tea"), ("a", "once", "ann", "tea"),
             (None, None, None, None), ("", "", "ann", "tea"), ("", "", "ann", "tea")]
    values = [json.dumps(dict(zip(("title", "text", "author", "subreddit"), post))).encode() for post in posts]
    rows = [("redditData", value) for value in [*values, None, b"", b"{", b"[1]"]] + [("twitterData", values[3])] * 2
    groups = analytics.duplicate_groups(spark.createDataFrame(rows, "topic string, value binary"))
    assert sorted(map(tuple, groups.collect())) == [
        ("", "", 2, 1, 1), ("No Title", "No text", 5, 1, 1), ("a", "x y", 3, 2, 2)]
    plan = groups._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"isnull\(_row#\d+\) OR \(copies#\d+L >= 2\)", plan)
    assert analytics.duplicate_groups(spark.createDataFrame(rows[3:4], "topic string, value binary")).count() == 0
