"""Jobs that publish or watch topics, against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from postwash.plans import models, reports, streams, transforms
from postwash.plans.records import SnapshotTable
from postwash.schemas import POST_TOPIC, TWEET_TOPIC
from postwash.session import run_folder
from postwash.sources.tables import read_table

pytestmark = pytest.mark.parametrize("folder", ["sf001", "odd"])


@pytest.fixture
def tables(request, folder):
    return request.getfixturevalue(folder)


def feed(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def rows(df):
    return Counter(map(tuple, df.collect()))


def iso(created_at):
    if created_at is None:
        return None
    return dt.datetime.fromisoformat(created_at.replace("Z", "+00:00")).isoformat()


def as_long(text):
    return None if text is None else int(text)


def normalized_tweets(tables):
    return [(as_long(t["id"]), t["text"], as_long(t["author_id"]), iso(t["created_at"]), "twitter")
            for t in feed(tables, "tweet_feed")]


def test_normalized_tweets(spark, tables):
    assert rows(transforms.normalize_tweets_job(spark, tables)) == Counter(normalized_tweets(tables))


def test_published_posts_are_the_feed(spark, tables):
    want = Counter((p["id"], p["title"], p["selftext"], "unknown" if p["author"] in (None, "[deleted]") else p["author"],
                    p["score"]) for p in feed(tables, "post_feed"))
    assert rows(streams.ingest_posts_job(spark, tables).select("id", "title", "text", "author", "score")) == want


def test_published_tweets_hit_a_keyword(spark, tables):
    hit = {row.id for row in transforms.match_rules_job(spark, tables).select("id").collect()}
    want = Counter(t for t in normalized_tweets(tables) if str(t[0]) in hit)
    got = streams.ingest_tweets_job(spark, tables).select("id", "text", "author_id", "timestamp", "source")
    assert rows(got) == want


def test_raw_topics_hold_both_feeds(spark, tables):
    want = Counter((POST_TOPIC, "reddit", p["id"], p["selftext"]) for p in feed(tables, "post_feed"))
    want += Counter((TWEET_TOPIC, "twitter", t["id"], t["text"]) for t in feed(tables, "tweet_feed"))
    assert rows(streams.publish_raw_job(spark, tables)) == want


def test_one_consumer_reads_both_topics(spark, tables):
    want = Counter((m["topic"], m["partition_id"], m["log_offset"], m["value"])
                   for m in brute.messages(tables) if m["topic"] in (POST_TOPIC, TWEET_TOPIC))
    got = streams.read_topics_job(spark, tables).select("topic", "partition_id", "log_offset", "value")
    assert Counter((t, p, o, None if v is None else bytes(v)) for t, p, o, v in got.collect()) == want


def test_watched_text_is_whole(spark, tables):
    text = {(m["topic"], m["partition_id"], m["log_offset"]): brute.string_field(brute.as_object(m["value"]), "text")
            for m in brute.messages(tables) if m["topic"] in (POST_TOPIC, TWEET_TOPIC)}
    seen = streams.preview_job(spark, tables).select("topic", "partition_id", "log_offset", "text").collect()
    assert len(seen) == len(text) and {tuple(r[:3]): r[3] for r in seen} == text
    clean = streams.clean_all_text_job(spark, tables).select("topic", "partition_id", "log_offset", "text").collect()
    assert {tuple(r[:3]): r[3] for r in clean} == {
        k: "No text" if t is None else t.replace("\n", " ") for k, t in text.items()}


def test_duplicate_groups(spark, tables):
    groups = {}
    for m in brute.messages(tables):
        if m["topic"] == POST_TOPIC:
            f = brute.filled(brute.five_fields(m["value"]), flatten=True)
            groups.setdefault((f["title"], f["text"]), []).append((f["author"], f["subreddit"]))
    want = {(*key, len(held), len({a for a, _ in held}), len({c for _, c in held}))
            for key, held in groups.items() if len(held) > 1}
    assert set(rows(reports.duplicate_groups_job(spark, tables))) == want


def test_snapshot_over_batches_and_replays(spark, tables):
    posts = read_table(spark, tables, "post_feed")
    snapshot = SnapshotTable(spark, run_folder(spark, "snapshot"))
    parts = [posts.where(F.pmod(F.hash("fetched_at"), F.lit(3)) == i) for i in range(3)]
    for batch in (0, 1, 2, 1):
        snapshot.merge(parts[batch], batch)
    latest, deliveries = {}, Counter()
    for p in feed(tables, "post_feed"):
        deliveries[p["id"]] += 1
        state = tuple(-2**63 if v is None else v for v in (p["score"], p["num_comments"]))
        latest[p["id"]] = max(latest.get(p["id"], (p["fetched_at"], state)), (p["fetched_at"], state))
    got = snapshot.read()
    assert got.columns == [*posts.columns, "deliveries"]
    found = {r.id: r for r in got.collect()}
    assert {i: r.deliveries for i, r in found.items()} == deliveries
    assert {i: tuple(-2**63 if v is None else v for v in (r.score, r.num_comments)) for i, r in found.items()} == {
        i: state for i, (_, state) in latest.items()}


def test_posts_go_to_the_topic_of_their_language_once(spark, tables):
    posts = {(m["partition_id"], m["log_offset"]): brute.string_field(brute.as_object(m["value"]), "text")
             for m in brute.messages(tables) if m["topic"] == POST_TOPIC}
    routed = models.route_posts_by_language_job(spark, tables).collect()
    assert len(routed) == len(posts) and {(r.partition_id, r.log_offset) for r in routed} == set(posts)
    langs = {}
    for r in routed:
        text = posts[r.partition_id, r.log_offset]
        assert langs.setdefault(text, r.lang) == r.lang
        if text is None or not any(map(str.isalpha, text)):
            assert r.lang == "und"
    assert {"en", "de", "es", "fr", "pt"} <= set(langs.values())


def test_deduplication_state_is_bounded_by_the_horizon(spark, tables):
    times = {}
    for m in brute.messages(tables):
        if m["topic"] == POST_TOPIC:
            made = (brute.as_object(m["value"]) or {}).get("timestamp")
            number = isinstance(made, (int, float)) and not isinstance(made, bool)
            f = brute.five_fields(m["value"])
            times.setdefault((f["title"], f["text"]), []).append(
                made if number else m["log_time"].replace(tzinfo=dt.timezone.utc).timestamp())
    newest, day = max(map(max, times.values())), 86_400
    state = {r.form: r for r in streams.dedup_stream_within_state_job(spark, tables).collect()}
    assert state["unbounded"].state_rows == len(times)
    assert (sum(min(t) > newest - day for t in times.values()) <= state["bounded"].state_rows
            <= sum(max(t) > newest - 2 * day for t in times.values()))
    assert state["unbounded"].state_bytes > 0 and state["bounded"].state_bytes > 0


def test_latency_covers_every_published_post(spark, tables):
    batches = streams.clean_posts_stream_latency_job(spark, tables).collect()
    assert sum(b.messages for b in batches) == transforms.clean_posts_job(spark, tables).count()
    assert all(b.p99_seconds <= b.max_seconds and b.mean_seconds <= b.max_seconds for b in batches)
