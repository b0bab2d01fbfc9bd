"""The result table and the post snapshot: scored candidates and merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwash.functions.ids import record_id
from postwash.functions.sentiment import lexicon_score
from postwash.functions.text import clean_text
from postwash.functions.times import epoch_to_timestamp, parse_timestamp, utc_day
from postwash.operators.analytics import latest_deliveries
from postwash.operators.normalize import POST_SOURCE
from postwash.operators.record_versions import VersionedRecords
from postwash.plans.reports import lexicon
from postwash.plans.transforms import posts, tweets
from postwash.schemas import SENTIMENT_RECORD
from postwash.session import run_folder
from postwash.sources.tables import read_table
from postwash.streaming.sinks import BATCH_COLUMN


def scored_candidates(spark: SparkSession, tables: str, now: dt.datetime) -> DataFrame:
    """Result rows for every post and tweet delivery, scored with the lexicon.

    Post text follows the cleaner's rules (null as 'No text', line feeds as
    spaces); a missing or unparseable time becomes ``now``.
    """
    entries = lexicon(spark, tables)
    now_col = F.lit(now).cast("timestamp")
    post_rows = posts(spark, tables).select(
        F.lit("reddit").alias("source"), F.col("id").alias("source_id"),
        clean_text("selftext").alias("text"),
        F.coalesce(epoch_to_timestamp("created_utc"), now_col).alias("created_at"))
    tweet_rows = tweets(spark, tables).select(
        F.lit("twitter").alias("source"), F.col("id").alias("source_id"), "text",
        F.coalesce(parse_timestamp("created_at"), now_col).alias("created_at"))
    rows = post_rows.unionByName(tweet_rows)
    return rows.select(record_id("source", "source_id").alias("id"), "source", "text",
                       lexicon_score("text", entries).alias("sentiment_score"), "created_at")


class SnapshotTable:
    """Latest state per post id, merged when it is read.

    Each batch of deliveries adds one folder with a row per id it touched, so
    a batch writes no more than it brought; replaying it rewrites the same
    folder.  Reading takes each id's latest row over all folders: a later
    delivery replaces a stored row, an earlier or equal one leaves it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        latest_deliveries(batch, with_count=True).write.mode("overwrite") \
            .parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def read(self) -> DataFrame:
        changes = self.spark.read.parquet(self.path).drop(BATCH_COLUMN)
        order = ["fetched_at", "score", "num_comments"]
        rest = [c for c in changes.columns if c not in (*order, "id", "deliveries")]
        merged = changes.groupBy("id").agg(F.max(F.struct(*order, *rest)).alias("_row"),
                                           F.sum("deliveries").alias("deliveries"))
        return merged.select("id", "_row.*", "deliveries").select(*changes.columns)


# -- the versioned result table ------------------------------------------------------------

RECORDS_PER_DAILY_VERSION_SQL = """
WITH days AS (
    SELECT CAST(created_at AS DATE) AS day, count(*) AS added, count(sentiment_score) AS scored
    FROM stored_records GROUP BY ALL
)
SELECT day, added, CAST(sum(added) OVER (ORDER BY day) AS BIGINT) AS records,
       CAST(sum(scored) OVER (ORDER BY day) AS BIGINT) AS scored FROM days
"""

RECORDS_OF_LIVING_POSTS_SQL = """
WITH latest AS (SELECT id, max(fetched_at) AS fetched_at FROM post_feed GROUP BY id),
deleted AS (
    SELECT DISTINCT CAST('0x' || substr(sha256('reddit:' || id), 1, 15) AS BIGINT) AS id
    FROM post_feed SEMI JOIN latest USING (id, fetched_at) WHERE selftext IN ('[deleted]', '[removed]')
)
SELECT * FROM stored_records ANTI JOIN deleted USING (id)
"""


def compact_records_job(spark: SparkSession, tables: str) -> DataFrame:
    """A table that grew by one insert a day, merged; what each day's version holds, read after the merge."""
    run = run_folder(spark, "compact_records")
    records = read_table(spark, tables, "stored_records").withColumn("day", utc_day("created_at"))
    records.write.partitionBy("day").parquet(f"{run}/landed")
    table = VersionedRecords(spark, f"{run}/table")
    for (day,) in records.select("day").distinct().orderBy("day").collect():
        table.append(spark.read.schema(SENTIMENT_RECORD).parquet(f"{run}/landed/day={day}"), str(day))
    table.merge()
    table.drop_replaced()
    return table.versions().select(F.to_date("version").alias("day"), "added", "records", "scored")


def deleted_posts(posts: DataFrame) -> DataFrame:
    """The record ids of posts whose latest delivery has lost its text to the author or a moderator."""
    gone = F.coalesce(F.col("selftext").isin("[deleted]", "[removed]"), F.lit(False))
    latest = posts.groupBy("id").agg(F.max(F.struct("fetched_at", gone.alias("gone"))).alias("latest"))
    return latest.where("latest.gone").select(record_id(F.lit(POST_SOURCE), "id").alias("id"))


def purge_deleted_posts_job(spark: SparkSession, tables: str) -> DataFrame:
    """The result table after the posts deleted at their source have been erased from it."""
    table = VersionedRecords(spark, run_folder(spark, "purge_deleted_posts"))
    table.append(read_table(spark, tables, "stored_records"), "stored")
    table.erase(deleted_posts(posts(spark, tables)))
    return table.read()
