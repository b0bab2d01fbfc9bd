"""Keyword tracking that takes up new keywords while the stream of tweets runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwash.functions.times import parse_timestamp
from postwash.operators.rules import rule_hits
from postwash.sources.tables import path_exists
from postwash.streaming.sinks import ChangelogSink


class KeywordTracker:
    """Writes the tweets that each tracked keyword hits, one micro-batch at a time.

    ``requests`` reads the current table of keyword and requested_at.  Each
    micro-batch reads it anew and first stores the keywords that it uses, so a
    batch that is replayed after a failure gives the same hits, though
    keywords have been added since.  A keyword counts from its earliest request
    on and is never dropped.
    """

    def __init__(self, requests: Callable[[], DataFrame], path: str):
        self.requests = requests
        self.versions = f"{path.rstrip('/')}/keywords"
        self.hits = ChangelogSink(f"{path.rstrip('/')}/hits", ["keyword", "id"])

    def keywords(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """(keyword, since) as the micro-batch uses them."""
        version = f"{self.versions}/{batch_id}"
        if not path_exists(spark, f"{version}/_SUCCESS"):
            current = self.requests().groupBy("keyword").agg(F.min("requested_at").alias("since"))
            current.coalesce(1).write.mode("overwrite").parquet(version)
        return spark.read.parquet(version)

    def write_batch(self, tweets: DataFrame, batch_id: int) -> None:
        """``tweets`` has id, text and created_at; those without a valid time hit nothing."""
        keywords = self.keywords(tweets.sparkSession, batch_id)
        timed = tweets.select("id", "text", "created_at", parse_timestamp("created_at").alias("_time"))
        hits = (rule_hits(timed.where(F.col("_time").isNotNull()), keywords).join(keywords, "keyword")
                .where(F.col("_time") >= F.col("since")))
        self.hits.write_batch(hits.select("keyword", "id", "text", "created_at").dropDuplicates(["keyword", "id"]), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row for each keyword and tweet hit so far; a tweet delivered again gives no second one."""
        return self.hits.read(spark)
