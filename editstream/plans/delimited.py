"""Jobs over the delimited ``channel,user`` topic (``line_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.functions.render import count_line
from editstream.functions.text import decode_utf8
from editstream.operators.running import window_user_running_total
from editstream.operators.structure import delimited_lines
from editstream.operators.windows import window_counts
from editstream.plans.delivery import printed
from editstream.plans.tables import line_messages
from editstream.session import work_dir
from editstream.sources.publish import publish_text, read_published_text
from editstream.streaming.sinks import ConsoleSink

# The echo prefix, and the literal line printed when the template is not
# interpolated (the placeholder stays as written).
ECHO_PREFIX = "Kafka and Flink say: "
ECHO_LITERAL = "Kafka and Flink say: $s"


def delimited_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with exactly two comma fields, as channel and user."""
    lines = delimited_lines(line_messages(spark, tables_dir))
    return lines.where(F.col("outcome") == "kept").select("partition", "offset", "channel", "user_name")


def delimited_feed_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per outcome: kept, wrong_field_count or null_value."""
    lines = delimited_lines(line_messages(spark, tables_dir))
    return lines.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))


def delimited_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship window counts and global total fed by the delimited topic."""
    lines = delimited_lines(line_messages(spark, tables_dir))
    edits = lines.where(F.col("outcome") == "kept")
    totals = window_user_running_total(window_counts(edits))
    return totals.select(
        "window_start", "user_name", "channel", "edits", "running_total",
        count_line(F.col("running_total")).alias("line"),
    )


def echo_lines(messages: DataFrame, interpolate: bool = True) -> DataFrame:
    """``partition, offset, line``: every message's text behind a fixed prefix."""
    text = F.concat(F.lit(ECHO_PREFIX), F.coalesce(decode_utf8("value"), F.lit("null")))
    return messages.select("partition", "offset", (text if interpolate else F.lit(ECHO_LITERAL)).alias("line"))


def topic_echo(
    spark: SparkSession, tables_dir: str, interpolate: bool = True, console: ConsoleSink | None = None
) -> DataFrame:
    """Every message of the text topic, labelled with a fixed prefix and printed."""
    return printed(echo_lines(line_messages(spark, tables_dir), interpolate), "topic-echo", console)


def text_publish_roundtrip(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the topic's text lines as UTF-8 values without a key, and read them back.

    ``target`` is the folder to publish to (it must not exist yet); by
    default a fresh folder below the shared checkpoint root.
    """
    lines = line_messages(spark, tables_dir).where(F.col("value").isNotNull()).select(
        decode_utf8("value").alias("line")
    )
    target = target or work_dir(spark, "published-text")
    publish_text(lines, target, mode="errorifexists")
    return read_published_text(spark, target)
