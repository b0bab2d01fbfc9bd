"""Streams that keep lists, keywords and bursts: any split into micro-batches gives the batch result."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from postwash.session import run_folder
from postwash.sources.replay import replay_topic
from postwash.sources.transport import Transport
from postwash.streaming.keywords import KeywordTracker
from postwash.streaming.runner import run_stream

START = dt.datetime(2026, 3, 1)
POST = "subreddit string, id string, title string, created_utc double"
MESSAGE = "title string, text string, log_time timestamp, late boolean"


def stream(spark, rows, schema, transform, sink, run, parts=6):
    """Lands the rows in parts and runs the stream anew over each, on one checkpoint."""
    size = -(-len(rows) // parts)
    for begin in range(0, len(rows), size):
        spark.createDataFrame(rows[begin:begin + size], schema).coalesce(1).write.mode("append").parquet(f"{run}/in")
        out = transform(spark.readStream.schema(schema).parquet(f"{run}/in"))
        run_stream(out.writeStream.outputMode("update").foreachBatch(sink.write_batch), f"{run}/checkpoint")
    return sink.read(spark)


def test_a_keyword_counts_from_its_request(spark):
    """Keywords and tweets are made up; the second batch is replayed after a third keyword has come."""
    run = run_folder(spark, "test-keywords")
    requests = [("green tea", START)]
    tracker = KeywordTracker(lambda: spark.createDataFrame(requests, "keyword string, requested_at timestamp"), run)

    def batch(number, *tweets):
        rows = [(i, text, f"2026-03-{day:02}T00:00:00.000Z" if day else None) for i, text, day in tweets]
        tracker.write_batch(spark.createDataFrame(rows, "id string, text string, created_at string"), number)

    batch(0, ("1", "Tea, green!", 2), ("2", "coffee", 2), ("3", "green tea", None))
    requests.append(("Coffee", START + dt.timedelta(days=3)))
    second = [("1", "Tea, green!", 2), ("4", "coffee green tea", 5), ("5", "more coffee", 3)]
    batch(1, *second)
    requests.append(("more", START))
    batch(1, *second)
    assert sorted((r.keyword, r.id) for r in tracker.read(spark).collect()) == [
        ("Coffee", "4"), ("green tea", "1"), ("green tea", "4")]


@pytest.mark.parametrize("start, first", [("latest", {0: 100, 1: 100}), ({0: 7, 1: 99}, {0: 7, 1: 99}),
                                          (START + dt.timedelta(minutes=50), {0: 50, 1: 50})])
def test_replay_neither_skips_nor_repeats(spark, start, first):
    run = run_folder(spark, "test-replay")

    def land(offsets, partitions=(0, 1)):
        rows = [("t", p, i, START + dt.timedelta(minutes=i), b"") for p in partitions for i in offsets]
        spark.createDataFrame(rows, "topic string, partition_id int, log_offset long, log_time timestamp, value binary"
                              ).write.mode("append").parquet(f"{run}/log")

    def read(begin):
        messages = replay_topic(spark, Transport.files(f"{run}/log"), "t", begin, f"{run}/checkpoint")
        run_stream(messages.writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/checkpoint")

    land(range(100))
    read(start)
    land(range(100, 120))
    land(range(3), partitions=[2])
    read({0: 0})
    found = sorted(map(tuple, spark.read.parquet(f"{run}/out").select("partition_id", "log_offset").collect()))
    assert found == [(p, i) for p in (0, 1) for i in range(first[p], 120)] + [(2, i) for i in range(3)]
