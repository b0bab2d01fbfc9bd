"""Jobs that apply one transform of the cleaner or the producers to a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwash.functions.codec import decode_value, encode_json, extract_field, is_json_object
from postwash.functions.text import clean_text, flatten_newlines
from postwash.functions.times import iso_timestamp, parse_timestamp
from postwash.operators import clean, feeds, normalize, records, rules
from postwash.schemas import POST_PAYLOAD, POST_TOPIC, TWEET_PAYLOAD
from postwash.sources.tables import read_table
from postwash.sources.transport import Transport, read_topic

MESSAGE_KEY = ["partition_id", "log_offset"]


def posts(spark: SparkSession, tables: str) -> DataFrame:
    """The landed post feed with its declared schema."""
    return read_table(spark, tables, "post_feed", POST_PAYLOAD)


def tweets(spark: SparkSession, tables: str) -> DataFrame:
    """The landed tweet feed with its declared schema."""
    return read_table(spark, tables, "tweet_feed", TWEET_PAYLOAD)


def log(tables: str) -> Transport:
    """The topic log of a tables folder, as a file transport."""
    return Transport.files(f"{tables.rstrip('/')}/feed_messages.parquet")


def post_messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_topic(spark, log(tables), POST_TOPIC, stream=False)


def all_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every message of the log, whatever its topic."""
    return read_table(spark, tables, "feed_messages")


def decode_value_job(spark: SparkSession, tables: str) -> DataFrame:
    return all_messages(spark, tables).select(
        "topic", "partition_id", "log_offset", decode_value("value").alias("json"))


def parse_json_job(spark: SparkSession, tables: str) -> DataFrame:
    return clean.parse_raw_posts(post_messages(spark, tables), keep=MESSAGE_KEY)


def extract_field_job(spark: SparkSession, tables: str, name: str = "text") -> DataFrame:
    return all_messages(spark, tables).select("topic", "partition_id", "log_offset",
                          extract_field(decode_value("value"), name).alias("field"))


def select_post_fields_job(spark: SparkSession, tables: str) -> DataFrame:
    return clean.select_post_fields(post_messages(spark, tables), keep=MESSAGE_KEY)


def fill_missing_job(spark: SparkSession, tables: str) -> DataFrame:
    return clean.fill_missing(clean.select_post_fields(post_messages(spark, tables), keep=MESSAGE_KEY))


def filter_language_job(spark: SparkSession, tables: str) -> DataFrame:
    """Post messages whose body is English; a value that is not a JSON object
    has no body and is never kept."""
    msgs = post_messages(spark, tables).withColumn("_json", decode_value("value"))
    text = extract_field("_json", "text")
    objects = msgs.where(is_json_object("_json"))
    return clean.filter_language(
        objects.select(*MESSAGE_KEY, F.coalesce(text, F.lit("No text")).alias("text")))


def encode_json_job(spark: SparkSession, tables: str) -> DataFrame:
    p = posts(spark, tables)
    return p.select("id", encode_json(*p.columns).alias("value"))


def flatten_newlines_job(spark: SparkSession, tables: str) -> DataFrame:
    return posts(spark, tables).select(
        "id", flatten_newlines("title").alias("title"), flatten_newlines("selftext").alias("selftext"))


def clean_text_job(spark: SparkSession, tables: str) -> DataFrame:
    return posts(spark, tables).select("id", clean_text("selftext").alias("text"))


def iso_timestamp_job(spark: SparkSession, tables: str) -> DataFrame:
    return tweets(spark, tables).select(
        "id", iso_timestamp(parse_timestamp("created_at")).alias("timestamp"))


def event_time_job(spark: SparkSession, tables: str) -> DataFrame:
    return normalize.union_feeds(posts(spark, tables), tweets(spark, tables)) \
        .select("source", "id", "event_time")


def union_feeds_job(spark: SparkSession, tables: str) -> DataFrame:
    return normalize.union_feeds(posts(spark, tables), tweets(spark, tables))


def normalize_posts_job(spark: SparkSession, tables: str) -> DataFrame:
    return normalize.normalize_posts(posts(spark, tables))


def author_or_unknown_job(spark: SparkSession, tables: str) -> DataFrame:
    return posts(spark, tables).select("id", normalize.author_or_unknown("author").alias("author"))


def normalize_tweets_job(spark: SparkSession, tables: str) -> DataFrame:
    return normalize.normalize_tweets(tweets(spark, tables))


def tag_source_job(spark: SparkSession, tables: str) -> DataFrame:
    p = normalize.tag_source(posts(spark, tables).select("id"), normalize.POST_SOURCE)
    t = normalize.tag_source(tweets(spark, tables).select("id"), normalize.TWEET_SOURCE)
    return p.unionByName(t).select("source", "id")


def filter_keyword_job(spark: SparkSession, tables: str, keyword: str = "green tea") -> DataFrame:
    return rules.filter_keyword(tweets(spark, tables), keyword).select("id", "text")


def filter_community_job(spark: SparkSession, tables: str, name: str = "all") -> DataFrame:
    return feeds.filter_community(posts(spark, tables), name)


def skip_existing_job(spark: SparkSession, tables: str,
                      since: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    return feeds.skip_existing(posts(spark, tables), since)


def to_sentiment_records_job(spark: SparkSession, tables: str,
                             now: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
                             ) -> DataFrame:
    return records.to_sentiment_records(posts(spark, tables), now)


def lookup_records_job(spark: SparkSession, tables: str, source: str | None = "reddit",
                       id: int | None = None) -> DataFrame:
    return records.lookup_records(read_table(spark, tables, "stored_records"), source, id)


def distinct_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    return rules.distinct_rules(read_table(spark, tables, "keyword_rules"))


def match_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    return rules.match_rules(tweets(spark, tables), read_table(spark, tables, "keyword_rules"))


def dedup_posts_job(spark: SparkSession, tables: str) -> DataFrame:
    p = posts(spark, tables).select("title", "selftext", "id", "author", "subreddit")
    return clean.dedup_posts(p, keys=("title", "selftext"))


def clean_posts_job(spark: SparkSession, tables: str) -> DataFrame:
    return clean.clean_posts(post_messages(spark, tables))


def clean_posts_basic_job(spark: SparkSession, tables: str) -> DataFrame:
    return clean.clean_posts_basic(post_messages(spark, tables))


def read_topic_job(spark: SparkSession, tables: str, topic: str = POST_TOPIC) -> DataFrame:
    return read_topic(spark, log(tables), topic, stream=False) \
        .select("topic", "partition_id", "log_offset", "value")


def read_post_feed_job(spark: SparkSession, tables: str) -> DataFrame:
    return posts(spark, tables)


def read_tweet_feed_job(spark: SparkSession, tables: str) -> DataFrame:
    return tweets(spark, tables)


# -- DuckDB statements of the results (tables registered as views under their names) ----

#: Tokenizer of the statements below, the same rule as ``functions.text.TOKEN_PATTERN``.
_TOKENS = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{N}}_]+')"

FLATTEN_NEWLINES_SQL = """
SELECT id, replace(title, chr(10), ' ') AS title, replace(selftext, chr(10), ' ') AS selftext
FROM post_feed
"""

CLEAN_TEXT_SQL = """
SELECT id, replace(coalesce(selftext, 'No text'), chr(10), ' ') AS text FROM post_feed
"""

AUTHOR_OR_UNKNOWN_SQL = """
SELECT id, CASE WHEN author IS NULL OR author = '[deleted]' THEN 'unknown' ELSE author END AS author
FROM post_feed
"""

NORMALIZE_POSTS_SQL = """
SELECT id, title, selftext AS text,
       CASE WHEN author IS NULL OR author = '[deleted]' THEN 'unknown' ELSE author END AS author,
       subreddit, created_utc AS timestamp, url, score, num_comments AS comments,
       'reddit' AS source
FROM post_feed
"""

TAG_SOURCE_SQL = """
SELECT 'reddit' AS source, id FROM post_feed
UNION ALL
SELECT 'twitter' AS source, id FROM tweet_feed
"""

ALL_POSTS_SQL = "SELECT * FROM post_feed"

ALL_TWEETS_SQL = "SELECT * FROM tweet_feed"

POSTS_AFTER_START_SQL = "SELECT * FROM post_feed WHERE created_utc > 1772323200"

DISTINCT_RULES_SQL = "SELECT DISTINCT keyword FROM keyword_rules"

REDDIT_RECORDS_SQL = "SELECT * FROM stored_records WHERE source = 'reddit'"

POST_RECORDS_SQL = """
SELECT CAST('0x' || substr(sha256('reddit:' || id), 1, 15) AS BIGINT) AS id,
       'reddit' AS source, selftext AS text, CAST(NULL AS DOUBLE) AS sentiment_score,
       coalesce(make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)),
                TIMESTAMP '2026-04-01 00:00:00') AS created_at
FROM post_feed
"""

GREEN_TEA_TWEETS_SQL = f"""
SELECT id, text FROM tweet_feed
WHERE list_has_all({_TOKENS.format('text')}, ['green', 'tea'])
"""

RULE_MATCHED_TWEETS_SQL = f"""
WITH rules AS (
  SELECT DISTINCT list_distinct({_TOKENS.format('keyword')}) AS terms FROM keyword_rules),
tweets AS (SELECT *, {_TOKENS.format('text')} AS toks FROM tweet_feed)
SELECT id, text, author_id, created_at FROM tweets t
WHERE EXISTS (SELECT 1 FROM rules r WHERE len(r.terms) > 0 AND list_has_all(t.toks, r.terms))
"""

FEED_EVENT_TIMES_SQL = """
SELECT 'reddit' AS source, id, make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS event_time
FROM post_feed
UNION ALL
SELECT 'twitter' AS source, id, CAST(try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
FROM tweet_feed
"""

DISTINCT_POST_KEYS_SQL = """
SELECT title, selftext, id, author, subreddit FROM (
  SELECT title, selftext, id, author, subreddit,
         row_number() OVER (PARTITION BY title, selftext
                            ORDER BY id NULLS FIRST, author NULLS FIRST, subreddit NULLS FIRST) AS n
  FROM post_feed) WHERE n = 1
"""
