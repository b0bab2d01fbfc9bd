"""Streaming jobs over a tables folder.

Each job streams the table files from the start (``availableNow``), writes to
a fresh folder below the session's shared checkpoint folder, and returns the
written output read back.  Running a job's query again on the same checkpoint
processes nothing new, which the write-once jobs below demonstrate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwash.functions.codec import decode_value, encode_json, parse_json
from postwash.functions.times import parse_timestamp
from postwash.operators.clean import clean_fields, select_post_fields
from postwash.operators.normalize import normalize_posts, normalize_tweets
from postwash.operators.quarantine import tag_problems
from postwash.operators.rules import rule_hits
from postwash.operators.records import RecordTable, to_sentiment_records
from postwash.plans import pipelines
from postwash.plans.transforms import log, posts
from postwash.schemas import CLEAN_POST, POST_TOPIC, RAW_POST, RAW_TWEET, TWEET_TOPIC
from postwash.session import run_folder
from postwash.sources.feeds import read_post_feed, read_tweet_feed
from postwash.sources.replay import Start, replay_topic
from postwash.sources.tables import read_table, table_path
from postwash.sources.transport import Transport, read_topic, read_topics, to_messages, topic_writer
from postwash.streaming.bursts import duplicate_bursts
from postwash.streaming.dedup import dedup_stream, dedup_stream_within, save_seen_keys
from postwash.streaming.keywords import KeywordTracker
from postwash.streaming.newest import newest_posts_stream
from postwash.streaming.runner import DeliveryCounter, run_stream
from postwash.streaming.sinks import ChangelogSink, foreach_batch

CLEANED_TOPIC = "cleanedPosts"


def read_messages_back(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Messages written by a file topic sink, parsed back against ``schema``."""
    written = spark.read.schema("value binary, topic string").parquet(folder)
    return written.select("topic", parse_json(decode_value("value"), schema).alias("m")) \
        .select("topic", "m.*")


def _file_sink(df: DataFrame, folder: str, checkpoint: str, partition_by: list[str] | None = None):
    writer = (df.writeStream.format("parquet").option("path", folder).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_stream(writer, checkpoint)


# -- reading topics -----------------------------------------------------------------

def read_topics_job(spark: SparkSession, tables: str,
                    topics: tuple[str, ...] = (POST_TOPIC, TWEET_TOPIC)) -> DataFrame:
    """One consumer over both topics; a second run on the same checkpoint adds nothing."""
    run = run_folder(spark, "read_topics")
    for _ in range(2):
        stream = read_topics(spark, log(tables), list(topics), stream=True)
        _file_sink(stream.select("topic", "partition_id", "log_offset", "value"),
                   f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


# -- deduplication on streams --------------------------------------------------------

def dedup_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """First message of each (title, text) across micro-batches and restarts."""
    run = run_folder(spark, "dedup_stream")
    for _ in range(2):
        msgs = read_topic(spark, log(tables), POST_TOPIC, stream=True)
        fields = select_post_fields(msgs, keep=["partition_id", "log_offset"])
        out = dedup_stream(fields, ["title", "text"]).select("title", "text", "partition_id",
                                                             "log_offset")
        _file_sink(out, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def _timed_posts(spark: SparkSession, tables: str) -> DataFrame:
    """The fields of streamed post messages with the time of each post."""
    messages = read_topic(spark, log(tables), POST_TOPIC, stream=True)
    return select_post_fields(messages.withColumn("post_time", pipelines.post_time()),
                              keep=["partition_id", "log_offset", "post_time"])


def dedup_stream_within_job(spark: SparkSession, tables: str, horizon: str = "10 minutes") -> DataFrame:
    """Deduplicate (title, text) within a horizon of the post time, bounded state."""
    run = run_folder(spark, "dedup_stream_within")
    out = dedup_stream_within(_timed_posts(spark, tables), ["title", "text"], "post_time", horizon) \
        .select("title", "text", "partition_id", "log_offset", "post_time")
    _file_sink(out, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def dedup_stream_within_state_job(spark: SparkSession, tables: str, horizon: str = "1 day") -> DataFrame:
    """Keys and bytes that deduplication holds with and without a horizon.

    Measured at the end of a run over the whole topic, after expired keys have
    gone: what a horizon saves, to choose one.
    """
    run = run_folder(spark, "dedup_state")
    timed, keys = _timed_posts(spark, tables), ["title", "text"]
    forms = {"unbounded": dedup_stream(timed, keys),
             "bounded": dedup_stream_within(timed, keys, "post_time", horizon)}
    rows = []
    for form, stream in forms.items():
        query = _file_sink(stream.select(*keys), f"{run}/{form}", f"{run}/{form}-checkpoint")
        state = query.lastProgress["stateOperators"][0]
        rows.append((form, state["numRowsTotal"], state["memoryUsedBytes"]))
    return spark.createDataFrame(rows, "form string, state_rows bigint, state_bytes bigint")


def dedup_tweet_deliveries_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each tweet id once over the tweet feed stream and restarts."""
    run = run_folder(spark, "dedup_tweets")
    for _ in range(2):
        feed = read_tweet_feed(spark, table_path(tables, "tweet_feed"), stream=True)
        _file_sink(feed.dropDuplicates(["id"]), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


# -- the cleaner as a topic-to-topic stream -----------------------------------------

def _cleaned_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages_back(spark, folder, CLEAN_POST).drop("topic")


def clean_posts_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned English posts published once per key, read back from the output topic."""
    run = run_folder(spark, "clean_posts_stream")
    output = Transport.files(f"{run}/topics")
    pipelines.clean_posts_stream(spark, log(tables), POST_TOPIC, CLEANED_TOPIC,
                                 f"{run}/checkpoint", output=output)
    return _cleaned_messages(spark, output.location)


def resize_clean_stream_job(spark: SparkSession, tables: str, factor: int = 2) -> DataFrame:
    """What the cleaner publishes before and after its state gets ``factor`` times the partitions.

    Returns the fields of each published post and ``resized``, whether it came
    after the change.  The topic is read anew then, and no post comes twice.
    """
    run = run_folder(spark, "resize_clean_stream")
    before, after = (Transport.files(f"{run}/{name}") for name in ("before", "after"))
    pipelines.clean_posts_stream(spark, log(tables), POST_TOPIC, CLEANED_TOPIC, f"{run}/checkpoint", output=before)
    save_seen_keys(spark, f"{run}/checkpoint", f"{run}/seen")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(factor * int(partitions)))
    try:
        pipelines.continue_clean_posts_stream(spark, log(tables), POST_TOPIC, CLEANED_TOPIC, f"{run}/seen",
                                              f"{run}/resized", output=after)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    return (_cleaned_messages(spark, before.location).withColumn("resized", F.lit(False))
            .unionByName(_cleaned_messages(spark, after.location).withColumn("resized", F.lit(True))))


def clean_posts_stream_latency_job(spark: SparkSession, tables: str) -> DataFrame:
    """Delay from arrival to publication of cleaned posts, per micro-batch.

    All messages of a micro-batch are published under one time, which names it.
    """
    run = run_folder(spark, "clean_posts_latency")
    output = Transport.files(f"{run}/topics")
    cleaned = pipelines.cleaned_posts(read_topic(spark, log(tables), POST_TOPIC, stream=True), keep=("log_time",))
    values = cleaned.select(encode_json(*CLEAN_POST.fieldNames()).alias("value"), F.lit(CLEANED_TOPIC).alias("topic"),
                            F.col("log_time").alias("arrived"))
    run_stream(topic_writer(values, output, f"{run}/checkpoint", keep=("arrived",)))
    delay = (F.unix_micros("log_time") - F.unix_micros("arrived")) / F.lit(1_000_000.0)
    return (spark.read.parquet(output.location).groupBy(F.col("log_time").alias("published"))
            .agg(F.count(F.lit(1)).alias("messages"), F.avg(delay).alias("mean_seconds"),
                 F.percentile_approx(delay, 0.99).alias("p99_seconds"), F.max(delay).alias("max_seconds")))


def clean_posts_bounded_stream_job(spark: SparkSession, tables: str,
                                   horizon: str = "10 minutes") -> DataFrame:
    """The streaming cleaner with deduplication state bounded by a post-time horizon."""
    run = run_folder(spark, "clean_posts_bounded")
    output = Transport.files(f"{run}/topics")
    pipelines.clean_posts_stream(spark, log(tables), POST_TOPIC, CLEANED_TOPIC,
                                 f"{run}/checkpoint", output=output, horizon=horizon)
    return _cleaned_messages(spark, output.location)


def write_topic_job(spark: SparkSession, tables: str) -> DataFrame:
    """Earlier cleaner's rows appended to a topic as JSON; a restart adds nothing."""

    run = run_folder(spark, "write_topic")
    output = Transport.files(f"{run}/topics")
    for _ in range(2):
        msgs = read_topic(spark, log(tables), POST_TOPIC, stream=True)
        rows = dedup_stream(clean_fields(msgs, flatten=False), ["title", "text"])
        values = rows.select(encode_json(*CLEAN_POST.fieldNames()).alias("value"))
        run_stream(topic_writer(to_messages(values, topic=CLEANED_TOPIC), output,
                                f"{run}/checkpoint"))
    return _cleaned_messages(spark, output.location)


# -- producers -------------------------------------------------------------------------

def ingest_posts_job(spark: SparkSession, tables: str, since: float | None = None) -> DataFrame:
    """Landed posts published as raw post messages on the post topic."""
    run = run_folder(spark, "ingest_posts")
    out = Transport.files(f"{run}/topics")
    pipelines.ingest_posts(spark, table_path(tables, "post_feed"), out, f"{run}/checkpoint", since,
                           observe_as="posts")
    return read_messages_back(spark, out.location, RAW_POST)


def ingest_tweets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tweets hit by a tracked keyword published on the tweet topic."""
    run = run_folder(spark, "ingest_tweets")
    out = Transport.files(f"{run}/topics")
    pipelines.ingest_tweets(spark, table_path(tables, "tweet_feed"), out,
                            read_table(spark, tables, "keyword_rules"), f"{run}/checkpoint",
                            observe_as="tweets")
    return read_messages_back(spark, out.location, RAW_TWEET).drop("topic")


def delivery_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Messages acknowledged per topic by one run of both producers.

    Counts come from ``observe`` metrics of committed micro-batches; a failed
    write fails the run (``run_stream`` raises) instead of lowering a count.
    """
    run = run_folder(spark, "delivery_report")
    posts, tweets = (Transport.files(f"{run}/{name}") for name in ("posts", "tweets"))
    counter = DeliveryCounter()
    spark.streams.addListener(counter)
    try:
        queries = {
            POST_TOPIC: pipelines.ingest_posts(spark, table_path(tables, "post_feed"), posts,
                                               f"{run}/checkpoint-posts", observe_as="posts"),
            TWEET_TOPIC: pipelines.ingest_tweets(spark, table_path(tables, "tweet_feed"), tweets,
                                                 read_table(spark, tables, "keyword_rules"),
                                                 f"{run}/checkpoint-tweets", observe_as="tweets"),
        }
        counter.wait_for([q.runId for q in queries.values()])
    finally:
        spark.streams.removeListener(counter)
    rows = [(POST_TOPIC, counter.totals.get("posts.delivered", 0)),
            (TWEET_TOPIC, counter.totals.get("tweets.delivered", 0))]
    return spark.createDataFrame(rows, "topic string, delivered bigint")


def publish_raw_job(spark: SparkSession, tables: str) -> DataFrame:
    """Posts and tweets written as JSON messages into per-topic folders, read back."""

    run = run_folder(spark, "publish_raw")
    out = Transport.files(f"{run}/topics")
    post_values = normalize_posts(read_post_feed(spark, table_path(tables, "post_feed"), stream=True)) \
        .select(encode_json(*RAW_POST.fieldNames()).alias("value"), F.lit(POST_TOPIC).alias("topic"))
    tweet_values = normalize_tweets(read_tweet_feed(spark, table_path(tables, "tweet_feed"), stream=True)) \
        .select(encode_json(*RAW_TWEET.fieldNames()).alias("value"), F.lit(TWEET_TOPIC).alias("topic"))
    run_stream(topic_writer(to_messages(post_values.unionByName(tweet_values)), out,
                            f"{run}/checkpoint"))
    back = spark.read.parquet(out.location)
    m = parse_json(decode_value("value"), "source STRING, id STRING, text STRING")
    return back.select("topic", m.getField("source").alias("source"), m.getField("id").alias("id"),
                       m.getField("text").alias("text"))


# -- watching the stream ---------------------------------------------------------------

def _print_rows(rows) -> None:
    for row in rows:
        print(*row, sep="\t")


def _print_and_store(folder: str):
    """Each micro-batch stored, then printed whole by the tasks that hold its rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        batch.sparkSession.read.schema(batch.schema).parquet(
            f"{folder}/batch_id={batch_id}").foreachPartition(_print_rows)
    return foreach_batch(write)


def _watch(spark: SparkSession, tables: str, name: str, transform) -> DataFrame:
    run = run_folder(spark, name)
    stream = transform(pipelines.read_both_feeds(spark, log(tables)))
    run_stream(stream.writeStream.foreachBatch(_print_and_store(f"{run}/out")),
               f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").drop("batch_id")


def preview_job(spark: SparkSession, tables: str) -> DataFrame:
    """Text of every message of both topics, printed per micro-batch as it passes."""
    return _watch(spark, tables, "preview", pipelines.message_text)


def clean_all_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned text of every message of both topics, printed as it passes."""
    return _watch(spark, tables, "clean_all_text", pipelines.clean_all_text)


# -- windowed counts ---------------------------------------------------------------------

def message_volume_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Messages, bytes and null values per topic and UTC hour of arrival.

    Update mode with no watermark, so no row is dropped as late; each batch
    writes only the windows it changed (see ``ChangelogSink``).
    """
    run = run_folder(spark, "message_volume")
    sink = ChangelogSink(f"{run}/out", ["topic", "window_start"])
    msgs = read_topics(spark, log(tables), [POST_TOPIC, TWEET_TOPIC], stream=True)
    counts = (msgs.groupBy("topic", F.window("log_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
                   F.count_if(F.col("value").isNull()).cast("long").alias("nulls"))
              .select("topic", F.col("w.start").alias("window_start"), "messages", "bytes", "nulls"))
    run_stream(counts.writeStream.outputMode("update").foreachBatch(sink.write_batch),
               f"{run}/checkpoint")
    return sink.read(spark)


def keyword_trend_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct tweets hitting each keyword per UTC hour of the tweet time.

    Re-delivered tweets are dropped first (state of seen ids), then each tweet
    is matched against the broadcast rule table and counted in its window.
    """
    run = run_folder(spark, "keyword_trend")
    sink = ChangelogSink(f"{run}/out", ["keyword", "window_start"])
    feed = read_tweet_feed(spark, table_path(tables, "tweet_feed"), stream=True)
    timed = feed.withColumn("tweet_time", parse_timestamp("created_at")) \
        .where(F.col("tweet_time").isNotNull()).dropDuplicates(["id"])
    hits = rule_hits(timed.select("id", "text", "tweet_time"), read_table(spark, tables, "keyword_rules"))
    counts = (hits.groupBy("keyword", F.window("tweet_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("tweets"))
              .select("keyword", F.col("w.start").alias("window_start"), "tweets"))
    run_stream(counts.writeStream.outputMode("update").foreachBatch(sink.write_batch),
               f"{run}/checkpoint")
    return sink.read(spark)


# -- result table and snapshots ------------------------------------------------------------

def write_records_job(spark: SparkSession, tables: str) -> DataFrame:
    """Post records inserted once per id into the result table; returns the appended rows."""
    run = run_folder(spark, "write_records")
    table = RecordTable(spark, [table_path(tables, "stored_records")], f"{run}/records")
    appended = table.insert(to_sentiment_records(posts(spark, tables)))
    return appended


def store_sentiment_records_job(spark: SparkSession, tables: str,
                                now: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
                                ) -> DataFrame:
    """Lexicon-scored posts and tweets inserted under source-derived ids; the
    table after the run."""
    from postwash.plans.records import scored_candidates

    run = run_folder(spark, "store_records")
    table = RecordTable(spark, [table_path(tables, "stored_records")], f"{run}/records")
    table.insert(scored_candidates(spark, tables, now))
    return table.read()


def latest_post_versions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Re-delivered posts merged into a snapshot that keeps each post's latest state."""
    from postwash.plans.records import SnapshotTable

    run = run_folder(spark, "latest_versions")
    snapshot = SnapshotTable(spark, f"{run}/snapshot")
    feed = read_post_feed(spark, table_path(tables, "post_feed"), stream=True)
    run_stream(feed.writeStream.foreachBatch(foreach_batch(snapshot.merge)), f"{run}/checkpoint")
    return snapshot.read()


def quarantine_run(spark: SparkSession, tables: str) -> DataFrame:
    """Validate every message of both topics; failures go to a quarantine folder
    with their reason, the rest pass on unchanged.  Returns the quarantine."""
    run = run_folder(spark, "quarantine")

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_problems(batch).persist()
        try:
            tagged.where(F.col("reason").isNull()).drop("reason") \
                .write.mode("overwrite").parquet(f"{run}/passed/batch_id={batch_id}")
            tagged.where(F.col("reason").isNotNull()) \
                .write.mode("overwrite").parquet(f"{run}/quarantine/batch_id={batch_id}")
        finally:
            tagged.unpersist()

    msgs = read_topics(spark, log(tables), [POST_TOPIC, TWEET_TOPIC], stream=True)
    run_stream(msgs.writeStream.foreachBatch(route), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/quarantine").select("topic", "partition_id", "log_offset",
                                                          "reason")


# -- DuckDB statements of the results (tables registered as views under their names) ----

HOURLY_MESSAGE_VOLUME_SQL = """
SELECT topic, CAST(date_trunc('hour', log_time AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       count(*) AS messages, coalesce(sum(octet_length(value)), 0) AS bytes,
       count(*) FILTER (WHERE value IS NULL) AS nulls
FROM feed_messages WHERE topic IN ('redditData', 'twitterData')
GROUP BY ALL
"""

DISTINCT_TWEETS_SQL = "SELECT DISTINCT id, text, author_id, created_at FROM tweet_feed"


# -- replays, live keywords, bursts and lists kept on streams ------------------------------

#: Where a replay starts unless told otherwise.
REPLAY_FROM = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)

REPLAYED_MESSAGES_SQL = """
WITH starts AS (
    SELECT partition_id, min(log_offset) AS first FROM feed_messages
    WHERE topic = 'redditData' AND log_time >= TIMESTAMP '2026-03-15 00:00:00' GROUP BY partition_id
)
SELECT topic, partition_id, log_offset, value FROM feed_messages JOIN starts USING (partition_id)
WHERE topic = 'redditData' AND log_offset >= first
"""

LIVE_KEYWORD_HITS_SQL = r"""
WITH rules AS (
    SELECT keyword, min(requested_at) AS since,
           list_distinct(regexp_extract_all(lower(keyword), '[\p{L}\p{N}_]+')) AS terms
    FROM keyword_rules GROUP BY keyword
), tweets AS (
    SELECT DISTINCT id, text, created_at, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS tokens,
           try_cast(created_at AS TIMESTAMPTZ) AS made FROM tweet_feed
)
SELECT keyword, id, text, created_at FROM tweets JOIN rules
ON len(terms) > 0 AND list_has_all(tokens, terms) AND made >= since::TIMESTAMP AT TIME ZONE 'UTC'
"""

NEWEST_POSTS_BY_COMMUNITY_SQL = """
WITH posts AS (
    SELECT subreddit, id, max(created_utc) AS created_utc, arg_max(title, created_utc) AS title
    FROM post_feed GROUP BY subreddit, id
)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id)::INT AS rank,
       id, title, created_utc FROM posts QUALIFY rank <= 5
"""


def replay_topic_job(spark: SparkSession, tables: str, topic: str = POST_TOPIC, start: Start = REPLAY_FROM) -> DataFrame:
    """A topic streamed again from ``start``; a restart that asks for another start adds nothing."""
    run = run_folder(spark, "replay_topic")
    for begin in (start, {0: 0}):
        messages = replay_topic(spark, log(tables), topic, begin, f"{run}/checkpoint")
        _file_sink(messages.select("topic", "partition_id", "log_offset", "value"), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def _kept(changes: DataFrame, sink: ChangelogSink, checkpoint: str) -> DataFrame:
    """The latest rows of an update-mode stream, after a run over all that is there and a restart."""
    for _ in range(2):
        run_stream(changes.writeStream.outputMode("update").foreachBatch(sink.write_batch), checkpoint)
    return sink.read(changes.sparkSession)


def track_live_keywords_job(spark: SparkSession, tables: str) -> DataFrame:
    """The tweets that each keyword hits from its first request on."""
    run = run_folder(spark, "live_keywords")
    tracker = KeywordTracker(lambda: read_table(spark, tables, "keyword_rules"), run)
    feed = read_tweet_feed(spark, table_path(tables, "tweet_feed"), stream=True)
    run_stream(feed.writeStream.foreachBatch(tracker.write_batch), f"{run}/checkpoint")
    return tracker.read(spark)


def newest_posts_by_community_job(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The newest posts of every community, as a stream of deliveries leaves them."""
    run = run_folder(spark, "newest_by_community")
    feed = read_post_feed(spark, table_path(tables, "post_feed"), stream=True)
    return _kept(newest_posts_stream(feed, n), ChangelogSink(f"{run}/out", ["subreddit", "rank"]), f"{run}/checkpoint")


def late_messages(messages: DataFrame, horizon: dt.timedelta) -> DataFrame:
    """(title, text, log_time, late): late posts were made more than ``horizon`` before they were logged."""
    made = parse_json(decode_value("value"), "timestamp DOUBLE").getField("timestamp")
    age = F.unix_micros("log_time") / F.lit(1e6) - made
    late = (F.abs(made) < F.lit(float("inf"))) & (age > F.lit(horizon.total_seconds()))
    return select_post_fields(messages.withColumn("late", F.coalesce(late, F.lit(False))),
                              keep=["log_time", "late"]).select("title", "text", "log_time", "late")


def duplicate_bursts_job(spark: SparkSession, tables: str, horizon: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """How often each post was repeated within a horizon, and how many of its messages came late."""
    run = run_folder(spark, "duplicate_bursts")
    posts = late_messages(read_topic(spark, log(tables), POST_TOPIC, stream=True), horizon)
    sink = ChangelogSink(f"{run}/out", ["title", "text", "opened_at"])
    return _kept(duplicate_bursts(posts, horizon), sink, f"{run}/checkpoint").drop("expired")
