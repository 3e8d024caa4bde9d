"""Topic messages: captured tables, live Kafka topics and file replays.

A message row has the shape of Spark's Kafka source: ``topic, partition,
offset, timestamp, timestamp_type, key, value``. ``(topic, partition,
offset)`` names one message; a range read twice gives exact copies, which
:func:`distinct_messages` removes while keeping producer retries, which have
offsets of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from editstream.functions.text import decode_utf8

MESSAGE_KEY = ["topic", "partition", "offset"]

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def read_captured_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic captured to parquet, with the Kafka source's columns."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def kafka_read_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source reading one topic.

    ``starting_offsets`` is ``earliest``, ``latest`` or a JSON offset map; a
    streaming query resumes from its checkpoint instead once it has one.
    Offsets are never committed to the broker: progress lives in the
    checkpoint.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    options.update(extra or {})
    return options


def read_topic_stream(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "parquet",
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of topic messages.

    ``fmt="kafka"`` reads a live topic (``source`` is the topic name and
    ``kafka_options`` come from :func:`kafka_read_options`). ``fmt="parquet"``
    reads a folder of message files in modification-time order, as written by
    :func:`editstream.streaming.replay.write_topic_replay`.
    """
    if fmt == "kafka":
        options = dict(kafka_options or {})
        options.setdefault("subscribe", source)
        return spark.readStream.format("kafka").options(**options).load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(source)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a message are equal in every column, so any copy serves. Apply
    it after projecting to the columns a job needs, so the shuffle that finds
    copies carries only those.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def message_text(messages: DataFrame) -> DataFrame:
    """Decode each message value as UTF-8, keeping the read-order columns.

    One row per distinct message: ``partition, offset, timestamp, text``.
    """
    decoded = messages.select(
        "topic", "partition", "offset", "timestamp", decode_utf8("value").alias("text")
    )
    return distinct_messages(decoded).select("partition", "offset", "timestamp", "text")
