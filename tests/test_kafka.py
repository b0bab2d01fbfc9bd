"""What the Kafka connector is asked for, recorded without a broker."""

from __future__ import annotations

from types import SimpleNamespace

from postwash.sources.transport import Transport, read_topics, topic_writer


class Recorder:
    """Stands in for a reader or writer: notes formats, options and modes."""

    def __init__(self):
        self.seen = {}

    def format(self, name):
        return self.option("format", name)

    def option(self, key, value):
        self.seen[key] = value
        return self

    def options(self, **options):
        self.seen |= options
        return self

    def outputMode(self, mode):
        return self.option("mode", mode)

    def load(self):
        return self

    def select(self, *columns):
        self.columns = columns
        return self


def test_reader_options(spark):
    reader = Recorder()
    read_topics(SimpleNamespace(readStream=reader), Transport.kafka("a:9092,b:9092", maxOffsetsPerTrigger="100"),
                ["posts", "tweets"])
    assert reader.seen == {"format": "kafka", "kafka.bootstrap.servers": "a:9092,b:9092", "subscribe": "posts,tweets",
                           "startingOffsets": "earliest", "maxOffsetsPerTrigger": "100"}
    assert len(reader.columns) == 5


def test_writer_options(spark):
    writer = Recorder()
    messages = SimpleNamespace(writeStream=writer, drop=lambda *columns: messages)
    topic_writer(messages, Transport.kafka("a:9092"), "/checkpoint")
    assert writer.seen == {"format": "kafka", "kafka.bootstrap.servers": "a:9092",
                           "checkpointLocation": "/checkpoint", "mode": "append"}
