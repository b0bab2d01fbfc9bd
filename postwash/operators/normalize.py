"""Shape landed feed payloads into the records published on the topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwash.functions.times import epoch_to_timestamp, iso_timestamp, parse_timestamp

POST_SOURCE = "reddit"
TWEET_SOURCE = "twitter"


def author_or_unknown(author: Column | str) -> Column:
    """'unknown' for a missing author or one reported as exactly '[deleted]'."""
    a = F.col(author) if isinstance(author, str) else author
    return F.coalesce(F.nullif(a, F.lit("[deleted]")), F.lit("unknown"))


def tag_source(df: DataFrame, name: str) -> DataFrame:
    """Add the constant ``source`` column naming the feed a record came from."""
    return df.withColumn("source", F.lit(name))


def normalize_posts(payload: DataFrame) -> DataFrame:
    """The ten-field post record from a landed post payload.

    Renames selftext, created_utc and num_comments; the author becomes
    'unknown' when missing or deleted; every other value is unchanged.
    """
    return tag_source(payload.select(
        "id", "title", F.col("selftext").alias("text"),
        author_or_unknown("author").alias("author"), "subreddit",
        F.col("created_utc").alias("timestamp"), "url", "score",
        F.col("num_comments").alias("comments")), POST_SOURCE)


def exact_long(text: Column | str) -> Column:
    """A decimal string as a 64-bit integer, exactly; null when not one."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("long"))


def normalize_tweets(payload: DataFrame) -> DataFrame:
    """The five-field tweet record: exact 64-bit ids and an ISO-8601 time."""
    return tag_source(payload.select(
        exact_long("id").alias("id"), "text", exact_long("author_id").alias("author_id"),
        iso_timestamp(parse_timestamp("created_at")).alias("timestamp")), TWEET_SOURCE)


def post_events(payload: DataFrame, text: Column | None = None) -> DataFrame:
    """Posts as (source, id, text, event_time); text defaults to selftext."""
    return payload.select(
        F.lit(POST_SOURCE).alias("source"), F.col("id").cast("string").alias("id"),
        (text if text is not None else F.col("selftext")).alias("text"),
        epoch_to_timestamp("created_utc").alias("event_time"))


def tweet_events(payload: DataFrame) -> DataFrame:
    """Tweets as (source, id, text, event_time); a bad time gives null."""
    return payload.select(
        F.lit(TWEET_SOURCE).alias("source"), F.col("id").cast("string").alias("id"), "text",
        parse_timestamp("created_at").alias("event_time"))


def union_feeds(posts: DataFrame, tweets: DataFrame) -> DataFrame:
    """Both feeds as one frame of source, id, text and event_time, duplicates kept."""
    return post_events(posts).unionByName(tweet_events(tweets))
