"""A stopped cleaner goes on with other state partitions and publishes nothing twice."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from postwash.plans.pipelines import clean_posts_stream, continue_clean_posts_stream
from postwash.plans.streams import resize_clean_stream_job
from postwash.plans.transforms import clean_posts_job
from postwash.session import run_folder
from postwash.sources.transport import Transport
from postwash.streaming.dedup import save_seen_keys


@pytest.fixture
def partitions(spark):
    """Sets the number of state partitions of queries that start in a test."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_each_post_once_before_and_after(spark, odd, partitions):
    run = run_folder(spark, "test-resized")
    log = spark.read.parquet(f"{odd}/feed_messages.parquet")
    topic = log.where("topic = 'redditData'").first()

    def land(numbers):
        """Messages made up for this test."""
        rows = [topic.asDict() | {"log_offset": 10_000 + i, "value": json.dumps(
            {"title": f"the {i} birds", "text": "and this is what they were singing to us"}).encode()} for i in numbers]
        spark.createDataFrame(rows, log.schema).write.mode("append").parquet(f"{run}/log")

    def titles(*outputs):
        return Counter(json.loads(bytes(row.value))["title"] for output in outputs
                       for row in spark.read.parquet(output.location).collect())

    source, before, after = (Transport.files(f"{run}/{name}") for name in ("log", "before", "after"))
    land([*range(30), *range(10)])
    partitions(3)
    clean_posts_stream(spark, source, "redditData", "clean", f"{run}/checkpoint", output=before)
    save_seen_keys(spark, f"{run}/checkpoint", f"{run}/seen")
    assert spark.read.parquet(f"{run}/seen").count() == 30

    land(range(20, 40))  # arrives while the cleaner is stopped
    partitions(5)
    resume = lambda trigger: continue_clean_posts_stream(spark, source, "redditData", "clean", f"{run}/seen",
                                                         f"{run}/resized", output=after, trigger=trigger)
    resume("available_now")
    assert titles(before, after) == Counter(f"the {i} birds" for i in range(40))
    land(range(50))
    query = resume("1 second")
    land(range(60))
    query.processAllAvailable()
    query.stop()
    assert titles(before, after) == Counter(f"the {i} birds" for i in range(60))
    state = spark.read.format("state-metadata").load(f"{run}/resized").first()
    assert state.numPartitions == 5


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_a_reread_topic_publishes_nothing_new(spark, tables, request):
    folder = request.getfixturevalue(tables)
    found = resize_clean_stream_job(spark, folder)
    assert found.where("resized").count() == 0
    assert found.count() == clean_posts_job(spark, folder).count()
