"""Topic logs on Kafka or on files, with one message layout for both.

A message has the columns of :data:`postwash.schemas.MESSAGE`: ``topic``,
``partition_id``, ``log_offset``, ``log_time`` and ``value`` (bytes).  On Kafka
they are the connector's ``topic``, ``partition``, ``offset``, ``timestamp``
and ``value``; on files they are the columns of Parquet files, written
partitioned by ``topic`` so that reading one topic prunes the others.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postwash.sources.tables import path_exists
from postwash.schemas import MESSAGE


@dataclass(frozen=True)
class Transport:
    """Where topics live: ``kind`` is 'files' or 'kafka'.

    For files, ``location`` is the log's Parquet file or folder; for Kafka, the
    bootstrap servers.  ``options`` are passed to the reader and writer
    (for example ``kafka.security.protocol`` or ``maxOffsetsPerTrigger``).
    """

    kind: str
    location: str
    options: dict = field(default_factory=dict)

    @staticmethod
    def files(location: str, **options: str) -> "Transport":
        return Transport("files", location, dict(options))

    @staticmethod
    def kafka(bootstrap_servers: str, **options: str) -> "Transport":
        return Transport("kafka", bootstrap_servers, dict(options))


def _file_log(spark: SparkSession, transport: Transport, stream: bool) -> DataFrame:
    from postwash.sources.tables import _is_directory

    path = transport.location.rstrip("/")
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(MESSAGE).options(**transport.options)
    if stream and not _is_directory(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_topics(spark: SparkSession, transport: Transport, topics: list[str] | tuple[str, ...],
                stream: bool = True, starting_offsets: str = "earliest") -> DataFrame:
    """One consumer over several topics, from ``starting_offsets``.

    On a stream the consumed offsets live in the query's checkpoint, so a
    restart on the same checkpoint re-reads nothing.  Topics match exactly.
    """
    topics = list(topics)
    if transport.kind == "kafka":
        reader = spark.readStream if stream else spark.read
        raw = (reader.format("kafka")
               .option("kafka.bootstrap.servers", transport.location)
               .option("subscribe", ",".join(topics))
               .option("startingOffsets", starting_offsets)
               .options(**transport.options)
               .load())
        return raw.select(
            "topic", F.col("partition").alias("partition_id"), F.col("offset").alias("log_offset"),
            F.col("timestamp").alias("log_time"), "value")
    if transport.kind != "files":
        raise ValueError(f"unknown transport {transport.kind!r}")
    if starting_offsets != "earliest":
        raise ValueError("a file log is always read from its first file")
    log = _file_log(spark, transport, stream)
    return log.where(F.col("topic").isin(topics)).select(*MESSAGE.fieldNames())


def read_topic(spark: SparkSession, transport: Transport, topic: str, stream: bool = True,
               starting_offsets: str = "earliest") -> DataFrame:
    """Every message of one topic, from the earliest offset by default."""
    return read_topics(spark, transport, [topic], stream, starting_offsets)


def to_messages(df: DataFrame, value: str = "value", topic: str | None = None) -> DataFrame:
    """Shape rows for a topic sink: ``value`` as bytes plus a ``topic`` column.

    ``topic`` names one topic for every row; without it the frame must already
    have a ``topic`` column that routes each row.
    """
    topic_col = F.lit(topic) if topic is not None else F.col("topic")
    return df.select(F.col(value).cast("binary").alias("value"), topic_col.alias("topic"))


def topic_writer(messages: DataFrame, transport: Transport, checkpoint: str,
                 keep: tuple[str, ...] = ()) -> DataStreamWriter:
    """An append-mode stream writer of messages (``value``, ``topic``).

    Kafka routes each row by its ``topic`` column (at-least-once).  Files are
    written as Parquet partitioned by topic, with the write time as
    ``log_time``; the file sink is exactly-once and owns the metadata of its
    folder, so each writing query needs its own ``location``: a folder that
    another query has written to is refused.  ``keep`` names further columns
    that files store with each message; Kafka has no place for them.
    """
    if transport.kind == "kafka":
        return (messages.drop(*keep).writeStream.format("kafka")
                .option("kafka.bootstrap.servers", transport.location)
                .options(**transport.options)
                .option("checkpointLocation", checkpoint)
                .outputMode("append"))
    spark = messages.sparkSession
    if (path_exists(spark, f"{transport.location}/_spark_metadata")
            and not path_exists(spark, f"{checkpoint}/metadata")):
        raise ValueError(f"{transport.location} belongs to a query with another checkpoint")
    out = messages.select("value", "topic", *keep, F.current_timestamp().alias("log_time"))
    return (out.writeStream.format("parquet")
            .option("path", transport.location)
            .option("checkpointLocation", checkpoint)
            .options(**transport.options)
            .partitionBy("topic")
            .outputMode("append"))
