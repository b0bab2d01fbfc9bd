"""Landed feed payloads: posts and tweets as files, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postwash.schemas import POST_PAYLOAD, TWEET_PAYLOAD


def read_files(spark: SparkSession, path: str, schema: T.StructType, stream: bool = False,
               fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a file or folder of landed payloads with a declared schema.

    Nothing is inferred: unknown fields are ignored and missing ones are null.
    As a stream, new files are picked up as they land; a single file is read
    through its folder with a file-name filter.
    """
    from postwash.sources.tables import _is_directory

    path = path.rstrip("/")
    reader = (spark.readStream if stream else spark.read).schema(schema).format(fmt)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if stream and not _is_directory(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_post_feed(spark: SparkSession, path: str, stream: bool = False, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed post payloads (id, title, selftext, author, subreddit, created_utc,
    url, score, num_comments, fetched_at); repeated deliveries stay repeated."""
    return read_files(spark, path, POST_PAYLOAD, stream, fmt, max_files_per_trigger)


def read_tweet_feed(spark: SparkSession, path: str, stream: bool = False, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed tweet payloads (id, text, author_id, created_at), all strings, so
    ids keep every digit."""
    return read_files(spark, path, TWEET_PAYLOAD, stream, fmt, max_files_per_trigger)
