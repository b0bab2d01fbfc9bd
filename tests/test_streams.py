"""Streaming behaviour: several micro-batches, restarts and stream-equals-batch."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from postwash.plans import pipelines, transforms
from postwash.plans.streams import CLEANED_TOPIC, _cleaned_messages
from postwash.schemas import POST_TOPIC
from postwash.session import shared_root
from postwash.sources.tables import read_table
from postwash.sources.transport import Transport


def _land(spark, tables, folder, cut=None, before=True):
    log = read_table(spark, tables, "feed_messages")
    if cut is not None:
        log = log.where((F.col("log_time") < F.lit(cut)) == F.lit(before))
    # Several files, so the stream reads them in several micro-batches.
    log.repartition(6).write.mode("append").parquet(folder)


def test_stream_equals_batch_over_restarts(spark, sf001):
    run = f"{shared_root(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    landed = Transport.files(f"{run}/log", maxFilesPerTrigger="2")
    output = Transport.files(f"{run}/out")
    cut = "2026-03-12 00:00:00"
    _land(spark, sf001, f"{run}/log", cut, before=True)
    pipelines.clean_posts_stream(spark, landed, POST_TOPIC, CLEANED_TOPIC, f"{run}/ck", output=output)
    first = _cleaned_messages(spark, output.location).count()
    _land(spark, sf001, f"{run}/log", cut, before=False)
    pipelines.clean_posts_stream(spark, landed, POST_TOPIC, CLEANED_TOPIC, f"{run}/ck", output=output)
    pipelines.clean_posts_stream(spark, landed, POST_TOPIC, CLEANED_TOPIC, f"{run}/ck", output=output)
    streamed = [(r.title, r.text) for r in _cleaned_messages(spark, output.location).collect()]
    batch = {(r.title, r.text) for r in transforms.clean_posts_job(spark, sf001).collect()}
    assert 0 < first < len(streamed)
    assert len(streamed) == len(set(streamed))
    assert set(streamed) == batch


def test_earlier_batch_wins(spark):
    run = f"{shared_root(spark)}/test-first-{uuid.uuid4().hex[:8]}"
    schema = "topic string, partition_id int, log_offset bigint, log_time timestamp, value binary"
    body = ("The weather was lovely and we walked along the river with our friends "
            "and all of them were happy.")
    first = [("redditData", 0, 1, None, ('{"title":"a","text":"%s","author":"late"}' % body).encode())]
    spark.createDataFrame([("redditData", 0, 0, None,
                            ('{"title":"a","text":"%s","author":"early"}' % body).encode())], schema) \
        .write.parquet(f"{run}/log/one")
    landed = Transport.files(f"{run}/log/one")
    output = Transport.files(f"{run}/out")
    pipelines.clean_posts_stream(spark, landed, POST_TOPIC, CLEANED_TOPIC, f"{run}/ck", output=output)
    spark.createDataFrame(first, schema).write.mode("append").parquet(f"{run}/log/one")
    pipelines.clean_posts_stream(spark, landed, POST_TOPIC, CLEANED_TOPIC, f"{run}/ck", output=output)
    rows = _cleaned_messages(spark, output.location).collect()
    assert [r.author for r in rows] == ["early"]
