"""Reading a topic again from a time, from offsets, or from its end."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwash.sources.tables import path_exists
from postwash.sources.transport import Transport, read_topic

#: A UTC time, an offset for each partition, or 'latest'.
Start = dt.datetime | dict[int, int] | str


def start_offsets(messages: DataFrame, start: Start) -> dict[int, int]:
    """The offset that each partition of a log starts at.

    For a time, that of the first message logged at or after it.  A partition
    without one starts behind its last message, as all do for 'latest'.
    """
    if isinstance(start, dict):
        return start
    behind = F.max("log_offset") + 1
    if start == "latest":
        first = behind
    elif isinstance(start, dt.datetime):
        first = F.coalesce(F.min(F.when(F.col("log_time") >= F.lit(start), F.col("log_offset"))), behind)
    else:
        raise ValueError(f"start is a time, offsets or 'latest', not {start!r}")
    return {partition: offset for partition, offset in messages.groupBy("partition_id").agg(first).collect()}


def _from(messages: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Messages at or above their partition's offset; partitions without one are read whole."""
    if not offsets:
        return messages
    known = F.create_map(*(F.lit(x) for pair in offsets.items() for x in pair))
    own = F.coalesce(F.try_element_at(known, "partition_id"), F.col("log_offset"))
    # The first condition reaches the files, which skip what is older than every start.
    return messages.where((F.col("log_offset") >= min(offsets.values())) | ~F.col("partition_id").isin(*offsets)).where(
        F.col("log_offset") >= own)


def replay_topic(spark: SparkSession, transport: Transport, topic: str, start: Start,
                 checkpoint: str | None = None) -> DataFrame:
    """The messages of a topic from ``start`` on; with the ``checkpoint`` of a query, as a stream.

    The first run resolves ``start`` to offsets and keeps them beside the query's
    own in its checkpoint.  A restart goes on where the run before ended,
    whatever ``start`` says then, and neither skips nor repeats a message.
    """
    if transport.kind == "kafka":
        options = {"startingOffsetsByTimestampStrategy": "latest"}
        if isinstance(start, dt.datetime):
            options["startingTimestamp"] = str(int(start.timestamp() * 1000))
        offsets = json.dumps({topic: start}) if isinstance(start, dict) else "latest"
        kafka = replace(transport, options=transport.options | options)
        return read_topic(spark, kafka, topic, stream=checkpoint is not None, starting_offsets=offsets)
    log = read_topic(spark, transport, topic, stream=False)
    if checkpoint is None:
        return _from(log, start_offsets(log, start))
    kept = f"{checkpoint}/start"
    if not path_exists(spark, f"{kept}/_SUCCESS"):
        rows = list(start_offsets(log, start).items())
        spark.createDataFrame(rows, "partition_id int, log_offset long").write.mode("overwrite").parquet(kept)
    offsets = dict(map(tuple, spark.read.parquet(kept).collect()))
    return _from(read_topic(spark, transport, topic, stream=True), offsets)
