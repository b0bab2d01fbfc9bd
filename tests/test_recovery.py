"""Results that must survive replays, shared folders and unusual text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postwash.functions.language import detect_language
from postwash.operators.language_profiles import trigrams
from postwash.plans.streams import delivery_report_job
from postwash.session import run_folder
from postwash.sources.transport import Transport, to_messages, topic_writer
from postwash.streaming.runner import run_stream


def test_both_producers_deliver_every_message(spark, sf001):
    found = {row.topic: row.delivered for row in delivery_report_job(spark, sf001).collect()}
    assert found["redditData"] == spark.read.parquet(f"{sf001}/post_feed.parquet").count()
    assert found["twitterData"] == 810


def test_a_topic_folder_has_one_writer(spark):
    root = run_folder(spark, "one-writer")
    spark.range(3).write.parquet(f"{root}/in")
    rows = spark.readStream.schema("id long").parquet(f"{root}/in").select(F.col("id").cast("string").alias("value"))
    writer = lambda name: topic_writer(to_messages(rows, topic="t"), Transport.files(f"{root}/out"), f"{root}/{name}")
    run_stream(writer("a"))
    run_stream(writer("a"))
    with pytest.raises(ValueError, match="another checkpoint"):
        writer("b")
    assert spark.read.parquet(f"{root}/out").count() == 3


def test_other_languages_are_not_english(spark):
    texts = {"Привет, как у тебя дела сегодня": "ru", "今天天气很好，我们去公园": "zh", "مرحبا كيف حالك اليوم": "ar",
             "Questa mattina sono andato al mercato con mia sorella": "it", "nice!": "en", "12 :-)": None}
    rows = spark.createDataFrame(list(texts.items()), "text string, lang string")
    assert all(row.lang == row.found for row in rows.withColumn("found", detect_language("text")).collect())


def test_trigrams_are_code_points(spark):
    row = spark.createDataFrame([("a😀bcd\n",)], "text string").select(trigrams("text").alias("grams")).first()
    assert row.grams == ["a😀b", "😀bc", "bcd", "cd\n"]
