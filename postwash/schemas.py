"""Declared schemas of the feeds, the topic log and the result table.

Nothing is inferred at read time: readers apply these schemas so that unknown
fields are ignored and missing ones become null.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: A post as the post feed delivers it (landed payload).
POST_PAYLOAD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

#: A tweet as the tweet feed delivers it; ids stay decimal text.
TWEET_PAYLOAD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

#: The ten-field post record published on the post topic.
RAW_POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("source", T.StringType()),
])

#: The five-field tweet record published on the tweet topic.
RAW_TWEET = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
])

#: The five post fields the cleaner keeps.
CLEAN_POST = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("comments", T.IntegerType()),
])

#: One message of a topic log: Kafka's columns, renamed, or the same on files.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

#: Rows of the sentiment result table.
SENTIMENT_RECORD = T.StructType([
    T.StructField("id", T.LongType(), nullable=False),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

#: Null replacements applied by the cleaner (capitals as published).
CLEAN_DEFAULTS = {
    "title": "No Title",
    "text": "No text",
    "author": "unknown",
    "subreddit": "unknown",
    "comments": 0,
}

POST_TOPIC = "redditData"
TWEET_TOPIC = "twitterData"
