"""Replaying a captured topic as a file stream.

A captured topic is cut into segments that follow offset order inside each
topic partition, and the segments are written one after another so that a
file stream source, which takes files in modification-time order, reads
every partition in offset order, a segment per trigger.

A bounded replay ends with one heartbeat message: its timestamp lies beyond
every real one by more than the lateness allowance, so the watermark passes
the last real window and that window closes, as a live feed's heartbeats
would close it. The heartbeat has partition -1, which no topic uses, and a
null value; jobs drop it before anything counts it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from editstream.session import small_table
from editstream.sources.topic import TOPIC_SCHEMA

HEARTBEAT_PARTITION = -1


def is_heartbeat(partition: F.Column | None = None) -> F.Column:
    col = F.col("partition") if partition is None else partition
    return col == HEARTBEAT_PARTITION


def write_topic_replay(
    messages: DataFrame,
    folder: str,
    *,
    segments: int = 6,
    heartbeat_after: str | None = "35 minutes",
    rows_per_file: int = 25_000,
) -> int:
    """Write ``messages`` to ``folder`` as ``segments`` offset-ordered segments.

    ``folder`` must be new, or hold an earlier replay that this one follows: the writer
    adds files and never replaces any.

    Returns the number of files per segment, which is the ``maxFilesPerTrigger`` that
    replays exactly one segment per micro-batch: every segment has that many files, all
    with rows. Where there are more files than cores, each core gets the same number, so
    that none is left to read the rest of a segment alone. A segment without rows is left out, and a topic without messages gives
    one empty file. With ``heartbeat_after`` set to the lateness allowance of the stream,
    a heartbeat timestamped an hour beyond it is written last, so every window closes.
    """
    spark = messages.sparkSession
    cols = [f.name for f in TOPIC_SCHEMA.fields]
    messages = messages.select(*cols)
    # One row per topic partition: small enough to send to every task, so the messages stay where they are.
    sources = messages.groupBy("topic", "partition").agg(F.min("offset"), F.max("offset"), F.unix_micros(F.max("timestamp"))).collect()
    bounds = small_table(spark, [tuple(r) for r in sources], "topic string, partition int, _lo bigint, _hi bigint, _latest bigint")
    segment = F.floor(
        (F.col("offset") - F.col("_lo")).cast("double") * segments / (F.col("_hi") - F.col("_lo") + 1)
    ).cast("int")
    staged_path = f"{folder.rstrip('/')}/_staged-{uuid.uuid4().hex[:8]}"
    tagged = messages.join(F.broadcast(bounds), ["topic", "partition"]).withColumn("_segment", segment)
    # Small files, as a topic captured in order has each segment in few tasks, and many are to read it again.
    tagged.drop("_lo", "_hi", "_latest").write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).partitionBy(
        "_segment"
    ).parquet(staged_path)
    staged = spark.read.schema(StructType([*TOPIC_SCHEMA.fields, StructField("_segment", IntegerType())])).parquet(staged_path)
    stream_path = replay_stream_path(folder)
    sizes = {r["_segment"]: r["count"] for r in staged.groupBy("_segment").count().collect()}  # one row per segment
    if not sizes:
        messages.limit(0).coalesce(1).write.mode("append").parquet(stream_path)
        return 1
    # Rows are dealt round robin, so with this many rows a file none stays empty.
    files = max(1, min(sizes.values()) // rows_per_file)
    cores = spark.sparkContext.defaultParallelism
    files -= files % cores if files > cores else 0
    for k in sorted(sizes):
        # Segments are written in order, so their files' modification times rise.
        part = staged.where(F.col("_segment") == k).select(*cols)
        (part.repartition(files) if files > 1 else part.coalesce(1)).write.mode("append").parquet(stream_path)
    if heartbeat_after is not None:
        last = bounds.agg(F.timestamp_micros(F.max("_latest")).alias("t"), F.first("topic", ignorenulls=True).alias("topic"))
        beat = last.select(
            F.col("topic"),
            F.lit(HEARTBEAT_PARTITION).alias("partition"),
            F.lit(0).cast("bigint").alias("offset"),
            (F.col("t") + F.expr(f"INTERVAL {heartbeat_after}") + F.expr("INTERVAL 1 HOUR")).alias("timestamp"),
            F.lit(0).alias("timestamp_type"),
            F.lit(None).cast("binary").alias("key"),
            F.lit(None).cast("binary").alias("value"),
        )
        beat.coalesce(1).write.mode("append").parquet(stream_path)
    return files


def with_ticks(messages: DataFrame, per_second: int = 1) -> DataFrame:
    """A stream of messages, and a tick every second: a heartbeat without a timestamp.

    Batches then go on coming when the feed falls silent, so that a job can act by the clock.
    """
    ticks = messages.sparkSession.readStream.format("rate").option("rowsPerSecond", per_second).option("numPartitions", 1).load()
    columns = {"partition": F.lit(HEARTBEAT_PARTITION), "offset": F.col("value")}
    return messages.unionByName(ticks.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields]))


def replay_stream_path(folder: str) -> str:
    """The folder a stream reads from, below a replay ``folder``."""
    return f"{folder.rstrip('/')}/messages"
