"""Streaming deduplication.

State holds one SHA-256 digest (32 bytes) per key instead of the key's text,
which for posts can run to tens of kilobytes.  ``dedup_stream`` keeps every
key forever, as the cleaner requires; ``dedup_stream_within`` bounds the state
with an event-time horizon.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_COLUMN = "_key_digest"


def key_digest(keys: Iterable[str]) -> Column:
    """32-byte digest of the key columns; null equals null and
    ('ab', 'c') differs from ('a', 'bc')."""
    return F.unhex(F.sha2(F.to_json(F.struct(*keys)), 256))


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        repeated = batch.column(KEY_COLUMN).to_pandas().duplicated()
        yield batch.filter(pa.array(~repeated.to_numpy()))


def dedup_stream(df: DataFrame, keys: Iterable[str] = ("title", "text")) -> DataFrame:
    """Emit the first row of each key; a key seen in any earlier micro-batch,
    or before a restart on the same checkpoint, is never emitted again.

    Copies that arrive close together are dropped before the shuffle, so that a
    text posted over and over doesn't go whole to the task that holds its state.
    On a batch frame the survivor is unspecified.
    """
    keyed = df.withColumn(KEY_COLUMN, key_digest(keys))
    return keyed.mapInArrow(_first_copies, keyed.schema).dropDuplicates([KEY_COLUMN]).drop(KEY_COLUMN)


def save_seen_keys(spark: SparkSession, checkpoint: str, folder: str) -> None:
    """Write the keys in the state of a stopped ``dedup_stream`` query to a new folder."""
    state = spark.read.format("statestore").load(checkpoint)
    state.select(f"key.{KEY_COLUMN}").write.parquet(folder)


def dedup_stream_after(df: DataFrame, seen: str, keys: Iterable[str] = ("title", "text"),
                       catching_up: bool = False) -> DataFrame:
    """``dedup_stream`` for a new query that also knows the keys saved in the folder ``seen``.

    The first micro-batch takes the saved keys into the state.  A row that comes
    in that same batch could get there before its saved key, so the first run on
    a checkpoint must be ``catching_up``: it compares rows with the folder too.
    Later runs on the checkpoint need the state alone.
    """
    spark = df.sparkSession
    keyed = df.withColumn(KEY_COLUMN, key_digest(keys))
    rows = keyed.mapInArrow(_first_copies, keyed.schema)
    if catching_up:
        saved = spark.read.parquet(seen).withColumnRenamed(KEY_COLUMN, "_saved")
        rows = rows.join(saved, F.col(KEY_COLUMN) == F.col("_saved"), "left_anti")
    saved = spark.readStream.schema(f"{KEY_COLUMN} binary").parquet(seen)
    return (rows.withColumn("_seen", F.lit(False))
            .unionByName(saved.withColumn("_seen", F.lit(True)), allowMissingColumns=True)
            .dropDuplicates([KEY_COLUMN]).where(~F.col("_seen")).drop(KEY_COLUMN, "_seen"))


def dedup_stream_within(df: DataFrame, keys: Iterable[str], time: str,
                        horizon: str = "10 minutes") -> DataFrame:
    """Deduplicate within an event-time horizon, with bounded state.

    A key is suppressed only while its first row is within ``horizon`` of the
    watermark; rows older than the watermark are dropped as late, and a key
    may be emitted again once its state has expired.
    """
    return (df.withColumn(KEY_COLUMN, key_digest(keys))
            .withWatermark(time, horizon)
            .dropDuplicatesWithinWatermark([KEY_COLUMN])
            .drop(KEY_COLUMN))
