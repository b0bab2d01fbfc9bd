"""Sentiment scored in batches by a model that each worker loads once."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postwash.functions.codec import extract_string
from postwash.operators.batch_sentiment import LetterSentiment, fit_letter_sentiment, score_in_batches
from postwash.plans.pipelines import score_topics
from postwash.schemas import MESSAGE
from postwash.session import run_folder
from postwash.sources.transport import Transport


@pytest.fixture(scope="module")
def model(spark, sf001):
    return LetterSentiment(fit_letter_sentiment(spark.read.parquet(f"{sf001}/rated_texts.parquet")))


def test_batches_equal_single_texts(spark, sf001, model):
    texts = [row.text for row in spark.read.parquet(f"{sf001}/rated_texts.parquet").select("text").collect()]
    texts += ["", "12 :-)", "good " * 20_000, None]
    random.Random(4).shuffle(texts)
    rows = spark.createDataFrame([(text,) for text in texts], "text string").repartition(5)
    for text, scored in rows.select("text", score_in_batches("text", model.load(), 7)).collect():
        if text is None:
            assert scored is None
        else:
            (predicted,), (score,) = model(np.array([text], object))
            assert tuple(scored) == (predicted, score) and -1 <= score <= 1
            assert (predicted, score) == (0, 0) or any(c.isalpha() for c in text)


def test_a_worker_loads_its_model_once(spark):
    log = spark.sparkContext.accumulator(0)

    def load():
        log.add(1)
        return lambda texts: (np.full(len(texts), os.getpid() % 2, np.int32), np.zeros(len(texts)))

    rows = spark.range(0, 5000, 1, 4).select(F.col("id").cast("string").alias("text"))
    assert rows.select(score_in_batches("text", load, 10).alias("s")).where("s.score = 0").count() == 5000
    assert 1 <= log.value <= 4  # at most once for each of the four tasks


def test_only_strings_are_texts(spark):
    cases = {'{"text": "a\\u00e9"}': "aé", '{"text": 1}': None, '{"text": null}': None, '{"text": {"text": "a"}}': None,
             '{"Text": "a"}': None, '["text"]': None, '{"text": "a"} x': None, "": None, '{"text": ""}': ""}
    rows = spark.createDataFrame(list(cases.items()), "value string, want string")
    assert [(r.value, r.found) for r in rows.withColumn("found", extract_string("value")).collect()] == list(cases.items())


def test_every_message_is_scored_once(spark, model):
    run = run_folder(spark, "test-scores")

    def land(offsets):
        rows = [("t", 0, i, None, b'{"text": "so good"}' if i % 2 else b"\xff") for i in offsets]
        spark.createDataFrame(rows, MESSAGE).write.mode("append").parquet(f"{run}/log")
        score_topics(spark, Transport.files(f"{run}/log"), ["t"], model.load(), f"{run}/checkpoint", f"{run}/out")

    land(range(10))
    land(range(10, 25))
    found = sorted(map(tuple, spark.read.parquet(f"{run}/out").collect()))
    assert [row[2] for row in found] == list(range(25))
    assert len({row[3:] for row in found if row[2] % 2}) == 1 and {row[3:] for row in found if row[2] % 2 == 0} == {(None, None)}
