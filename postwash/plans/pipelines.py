"""End-to-end dataflows: feed to topic, topic to topic, both topics to console.

Each pipeline is a streaming query with its own checkpoint, so it resumes
offsets and deduplication state after a stop or a failure.  Topics live on a
:class:`postwash.sources.transport.Transport` (Kafka or files).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwash.functions.codec import decode_value, encode_json, extract_field, extract_string
from postwash.functions.language import DEFAULT_LANGUAGES
from postwash.functions.text import clean_text
from postwash.operators.batch_sentiment import Scorer, score_in_batches
from postwash.operators.clean import clean_fields, filter_language
from postwash.operators.feeds import skip_existing
from postwash.operators.language_detector import LanguageDetector
from postwash.operators.language_profiles import detect_with_profiles
from postwash.operators.normalize import normalize_posts, normalize_tweets
from postwash.operators.rules import match_rules
from postwash.schemas import CLEAN_POST, POST_TOPIC, RAW_POST, TWEET_TOPIC
from postwash.sources.feeds import read_post_feed, read_tweet_feed
from postwash.sources.transport import Transport, read_topic, read_topics, to_messages, topic_writer
from postwash.streaming.dedup import dedup_stream, dedup_stream_after, dedup_stream_within
from postwash.streaming.runner import observe_deliveries, run_stream

CLEAN_FIELDS = CLEAN_POST.fieldNames()


def post_time() -> Column:
    """When the post of a message was made, else when the message arrived."""
    made = F.from_json(decode_value("value"), "timestamp DOUBLE").getField("timestamp")
    return F.coalesce(F.timestamp_micros(F.round(made * F.lit(1_000_000)).try_cast("long")), "log_time")


def cleaned_posts(messages: DataFrame, languages: tuple[str, ...] = DEFAULT_LANGUAGES,
                  horizon: str | None = None, keep: tuple[str, ...] = (),
                  detector: LanguageDetector | None = None) -> DataFrame:
    """The cleaner on a stream of post messages.

    Parse, fill, flatten and keep English; then each (title, text) once across
    all micro-batches, or only within ``horizon`` of the post time when given
    (bounded state; later rows are dropped).  ``keep`` names message columns to
    carry along.  A fitted ``detector`` judges the language in place of stop words.
    """
    if horizon is None:
        return dedup_stream(filter_language(clean_fields(messages, keep), languages=languages, detector=detector))
    timed = clean_fields(messages.withColumn("post_time", post_time()), [*keep, "post_time"])
    return dedup_stream_within(filter_language(timed, languages=languages, detector=detector), ["title", "text"],
                               "post_time", horizon)


def clean_posts_stream(spark: SparkSession, transport: Transport, input_topic: str,
                       output_topic: str, checkpoint: str, output: Transport | None = None,
                       trigger: str = "available_now", horizon: str | None = None,
                       languages: tuple[str, ...] = DEFAULT_LANGUAGES,
                       detector: LanguageDetector | None = None) -> StreamingQuery:
    """Topic to topic: cleaned English posts published as JSON, each key once.

    Reads ``input_topic`` from the earliest offset; writes values with the
    fields title, text, author, subreddit, comments (nulls kept) to
    ``output_topic`` on ``output`` (default: the input transport).
    """
    messages = read_topic(spark, transport, input_topic, stream=True)
    cleaned = cleaned_posts(messages, languages, horizon, detector=detector)
    values = cleaned.select(encode_json(*CLEAN_FIELDS).alias("value"))
    writer = topic_writer(to_messages(values, topic=output_topic), output or transport, checkpoint)
    return run_stream(writer, trigger=trigger)


def continue_clean_posts_stream(spark: SparkSession, transport: Transport, input_topic: str,
                                output_topic: str, seen: str, checkpoint: str, output: Transport | None = None,
                                trigger: str = "available_now", languages: tuple[str, ...] = DEFAULT_LANGUAGES,
                                detector: LanguageDetector | None = None) -> StreamingQuery:
    """The cleaner on a new checkpoint, without publishing again what an earlier one published.

    A query keeps the number of state partitions it started with.  To change it,
    stop the cleaner, save its keys with ``save_seen_keys``, set
    ``spark.sql.shuffle.partitions`` and continue here.  The topic is read from
    its start.  Each call first catches up with the messages present, comparing
    them with the saved keys, then goes on by ``trigger`` from its state alone;
    after a stop or failure, call it again with the same folders.

    A file log takes one writer, so there ``output`` must be a new folder.
    """
    def start(trigger: str, catching_up: bool) -> StreamingQuery:
        posts = filter_language(clean_fields(read_topic(spark, transport, input_topic, stream=True)),
                                languages=languages, detector=detector)
        cleaned = dedup_stream_after(posts, seen, catching_up=catching_up)
        values = cleaned.select(encode_json(*CLEAN_FIELDS).alias("value"))
        return run_stream(topic_writer(to_messages(values, topic=output_topic), output or transport, checkpoint),
                          trigger=trigger)

    caught_up = start("available_now", True)
    return caught_up if trigger == "available_now" else start(trigger, False)


def route_posts_by_language(spark: SparkSession, transport: Transport, input_topic: str,
                            profiles: DataFrame, checkpoint: str, output: Transport,
                            prefix: str = "posts-", trigger: str = "available_now") -> StreamingQuery:
    """Topic to topics: every message, value unchanged, to the topic of its language.

    The language is that of the post's text by learned profiles; posts without
    text or in a language without a profile go to the topic ending in 'und'.
    """
    messages = read_topic(spark, transport, input_topic, stream=True)
    lang = detect_with_profiles(extract_field(decode_value("value"), "text"), profiles, known_only=True)
    routed = messages.select("value", F.concat(F.lit(prefix), F.coalesce(lang, F.lit("und"))).alias("topic"),
                             "partition_id", "log_offset")
    return run_stream(topic_writer(routed, output, checkpoint, keep=("partition_id", "log_offset")),
                      trigger=trigger)


def ingest_posts(spark: SparkSession, feed_path: str, transport: Transport, checkpoint: str,
                 since: dt.datetime | float | None = None, trigger: str = "available_now",
                 observe_as: str | None = None) -> StreamingQuery:
    """Feed to topic: each landed post delivery as one raw post message on
    the post topic, optionally only posts created after ``since``."""
    posts = read_post_feed(spark, feed_path, stream=True)
    if since is not None:
        posts = skip_existing(posts, since)
    records = normalize_posts(posts)
    if observe_as:
        records = observe_deliveries(records, observe_as)
    values = records.select(encode_json(*RAW_POST.fieldNames()).alias("value"))
    return run_stream(topic_writer(to_messages(values, topic=POST_TOPIC), transport, checkpoint),
                      trigger=trigger)


def ingest_tweets(spark: SparkSession, feed_path: str, transport: Transport, rules: DataFrame,
                  checkpoint: str, trigger: str = "available_now",
                  observe_as: str | None = None) -> StreamingQuery:
    """Feed to topic: tweets hit by any tracked keyword, once per delivery,
    as raw tweet messages on the tweet topic."""
    tweets = match_rules(read_tweet_feed(spark, feed_path, stream=True), rules)
    records = normalize_tweets(tweets)
    if observe_as:
        records = observe_deliveries(records, observe_as)
    values = records.select(encode_json("id", "text", "author_id", "timestamp", "source")
                            .alias("value"))
    return run_stream(topic_writer(to_messages(values, topic=TWEET_TOPIC), transport, checkpoint),
                      trigger=trigger)


def message_text(messages: DataFrame) -> DataFrame:
    """(topic, partition_id, log_offset, text): the top-level 'text' member."""
    return messages.select("topic", "partition_id", "log_offset",
                           extract_field(decode_value("value"), "text").alias("text"))


def clean_all_text(messages: DataFrame) -> DataFrame:
    """The cleaner's text rules on every message of both feeds."""
    raw = message_text(messages)
    return raw.withColumn("text", clean_text("text"))


def read_both_feeds(spark: SparkSession, transport: Transport, stream: bool = True) -> DataFrame:
    """One consumer over the post and tweet topics."""
    return read_topics(spark, transport, [POST_TOPIC, TWEET_TOPIC], stream=stream)


def score_topics(spark: SparkSession, transport: Transport, topics: Iterable[str], load: Callable[[], Scorer],
                 checkpoint: str, folder: str, trigger: str = "available_now") -> StreamingQuery:
    """Sentiment of every message of the topics, as it arrives, stored once each below ``folder``.

    Rows have topic, partition_id, log_offset, predicted in {-1, 0, 1} and score
    in [-1, 1]; both are null for a message without a text.  Only the text is
    looked at.  ``load`` loads the model on a worker, as for ``score_in_batches``.
    """
    messages = read_topics(spark, transport, topics, stream=True)
    scored = messages.select("topic", "partition_id", "log_offset",
                             score_in_batches(extract_string(decode_value("value")), load).alias("_scored"))
    rows = scored.select("topic", "partition_id", "log_offset", "_scored.*")
    return run_stream(rows.writeStream.format("parquet").option("path", folder), checkpoint, trigger)
