"""Checks of captured topics: offsets, lateness and counter output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.functions.text import decode_utf8
from editstream.operators.audit import max_before, previous_value
from editstream.operators.counters import repair_counter
from editstream.operators.windows import tumbling_start
from editstream.plans.tables import counter_output, feed_messages
from editstream.sources.topic import MESSAGE_KEY

# A counter line: the prefix, an optional minus and decimal digits, nothing else.
COUNT_LINE_PATTERN = r"^Count: (-?[0-9]+)\z"


def _with_seen(messages: DataFrame) -> DataFrame:
    """Distinct messages with ``seen``: the latest timestamp at a lower offset of the partition."""
    distinct = messages.select(*MESSAGE_KEY, "timestamp").distinct()
    return max_before(distinct, partition=["topic", "partition"], order="offset", value="timestamp", out="seen")


def late_messages(spark: SparkSession, tables_dir: str, allowance_ms: int = 5000) -> DataFrame:
    """Messages whose timestamp lies more than ``allowance_ms`` behind one seen earlier in the partition."""
    seen = _with_seen(feed_messages(spark, tables_dir))
    behind = F.floor((F.unix_micros("seen") - F.unix_micros("timestamp")) / 1000).cast("bigint")
    lateness = F.when(F.col("seen") > F.col("timestamp"), behind).otherwise(F.lit(0).cast("bigint"))
    rows = seen.select(
        "partition", "offset", "timestamp",
        tumbling_start(F.col("timestamp"), 5).alias("window_start"),
        lateness.alias("lateness_ms"),
    )
    return rows.where(F.col("lateness_ms") > allowance_ms)


def partition_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct offsets, gaps, repeated reads and late messages."""
    messages = feed_messages(spark, tables_dir)
    per_offset = messages.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("_copies"), F.max("timestamp").alias("timestamp")
    )
    seen = max_before(per_offset, partition=["topic", "partition"], order="offset", value="timestamp", out="seen")
    audit = seen.groupBy("topic", "partition").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count(F.when(F.col("timestamp") < F.col("seen"), 1)).alias("late_messages"),
    )
    return audit.select(
        "topic", "partition", "rows", "messages",
        (F.col("rows") - F.col("messages")).alias("repeated_rows"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "min_timestamp", "max_timestamp", "late_messages",
    )


def _counter_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages of the counter topic with their ``count``, null where unreadable."""
    text = decode_utf8("value")
    count = F.when(text.rlike(COUNT_LINE_PATTERN), F.regexp_extract(text, COUNT_LINE_PATTERN, 1).try_cast("bigint"))
    return counter_output(spark, tables_dir).select(*MESSAGE_KEY, count.alias("count")).distinct()


def counter_output_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One continuous total per producer from its counter lines, across replays, restarts and wrap-around."""
    lines = _counter_lines(spark, tables_dir).where(F.col("count").between(-(1 << 31), (1 << 31) - 1))
    return repair_counter(lines.withColumnRenamed("count", "count_n"), partition=["topic", "partition"], order="offset")


def counter_output_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition of the counter topic: replayed lines, drops, wrap-around and unreadable lines."""
    lines = _counter_lines(spark, tables_dir)
    parsed = lines.where(F.col("count").isNotNull())
    with_prev = previous_value(parsed, partition=["topic", "partition"], order="offset", value="count", out="_prev")
    per_partition = with_prev.groupBy("topic", "partition").agg(
        F.min_by("count", "offset").alias("first_count"),
        F.max_by("count", "offset").alias("last_count"),
        F.max("count").alias("max_count"),
        F.count(F.when(F.col("count") < F.col("_prev"), 1)).alias("decreases"),
    )
    repeats = (
        parsed.groupBy("topic", "partition", "count")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("topic", "partition")
        .agg(F.sum(F.col("_n") - 1).alias("repeats"))
    )
    counts = lines.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("count").isNull(), 1)).alias("unparsed")
    )
    audit = counts.join(per_partition, ["topic", "partition"], "left").join(repeats, ["topic", "partition"], "left")
    return audit.select(
        "topic", "partition", "lines", "unparsed", "first_count", "last_count", "max_count",
        F.coalesce("decreases", F.lit(0).cast("bigint")).alias("decreases"),
        F.coalesce("repeats", F.lit(0).cast("bigint")).alias("repeats"),
    )

