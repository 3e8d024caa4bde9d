"""Which messages of a topic were read before, kept as ranges of offsets.

A message is named by topic, partition and offset. What was read is a short table of
ranges of consecutive offsets, so a message that comes again is recognised however
late it comes, and the record stays small however long a topic is read. Only keys are
compared and shuffled; whole rows move only where a message was in fact repeated.

Most messages come once or twice, so blocks of 64 offsets are compared first, each as a
few integers with a bit per offset (:func:`mark_blocks`). Single offsets are compared
only in blocks where a message came three times or more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editstream.operators.running import offset_bucket
from editstream.session import checkpoint_root, small_table
from editstream.sources.topic import MESSAGE_KEY

RANGES = "topic string, partition int, first_offset bigint, last_offset bigint, ignored bigint"
_SOURCE, _BITS = ["topic", "partition"], 16
_BLOCK = [*_SOURCE, "block"]


def offset_blocks(messages: DataFrame) -> DataFrame:
    """Per block of 64 offsets its ``rows``, and as bits the offsets that came (``came``) and those that came an even number of times (``even``)."""
    bit = F.expr("shiftleft(1L, cast(offset & 63 as int))")
    blocks = messages.groupBy(*_SOURCE, offset_bucket(F.col("offset"), 6).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(bit).alias("came"), F.bit_xor(bit).alias("odd")
    )
    return blocks.selectExpr(*_BLOCK, "rows", "came", "came & ~odd as even")


def mark_blocks(blocks: DataFrame, ranges: DataFrame) -> DataFrame:
    """:func:`offset_blocks` with the bits of offsets that ``ranges`` already hold (``seen``), and whether a message came more than twice (``crowded``)."""
    chunks = blocks.selectExpr(*_SOURCE, "shiftright(block, 10) as chunk").distinct()
    held = chunks.join(ranges, _SOURCE).selectExpr(
        *_SOURCE, "greatest(first_offset, shiftleft(chunk, 16)) as first", "least(last_offset, shiftleft(chunk, 16) + 65535) as last"
    )
    held = held.where("first <= last").selectExpr("*", "explode(sequence(shiftright(first, 6), shiftright(last, 6))) as block")
    held = held.selectExpr(
        *_BLOCK, "cast(greatest(first - shiftleft(block, 6), 0) as int) as low", "cast(least(last - shiftleft(block, 6), 63) as int) as high"
    )
    held = held.groupBy(*_BLOCK).agg(F.expr("bit_or(shiftleft(shiftrightunsigned(-1L, 63 - high + low), low))").alias("held"))
    return blocks.join(held, _BLOCK, "left").selectExpr(
        *_BLOCK, "came", "even", "came & coalesce(held, 0L) as seen", "rows > bit_count(came) + bit_count(even) as crowded"
    )


def repeated_in_blocks(marked: DataFrame) -> DataFrame:
    """The keys of :func:`mark_blocks` that came twice or were seen before, as :func:`mark_repeats` gives them."""
    bits = marked.where("even | seen != 0").selectExpr("*", "explode(sequence(0, 63)) as bit").where("getbit(even | seen, bit) = 1")
    return bits.selectExpr(*_SOURCE, "shiftleft(block, 6) + bit as offset", "1L + getbit(even, bit) as copies", "getbit(seen, bit) = 1 as seen")


def ranges_of_blocks(marked: DataFrame) -> DataFrame:
    """The offsets of :func:`mark_blocks` as ranges, joined within chunks of 65,536 offsets."""
    # A run starts at a bit whose lower neighbour is not set, and ends before the next bit that is not set.
    starts = "if(came = -1, array(0), filter(sequence(0, 63), i -> getbit(came & ~shiftleft(came, 1), i) = 1))"
    runs = marked.selectExpr("*", f"explode({starts}) as low").selectExpr("*", "~shiftrightunsigned(came, low) as after")
    # The highest bit alone has no negative, and follows a run of 63.
    runs = runs.selectExpr("*", "if(after = shiftleft(1L, 63), 63, bit_count((after & -after) - 1)) as length")
    runs = runs.selectExpr("*", "shiftleft(shiftrightunsigned(-1L, 64 - length), low) as run")
    pieces = runs.selectExpr(
        *_SOURCE, "shiftright(block, 10) as chunk", "shiftleft(block, 6) + low as first_offset", "shiftleft(block, 6) + low + length - 1 as last_offset",
        "cast(bit_count(even & run) + bit_count(seen & run) as bigint) as ignored",
    )
    return join_ranges(pieces, [*_SOURCE, "chunk"]).drop("chunk")


def join_ranges(pieces: DataFrame, within: list[str]) -> DataFrame:
    """``pieces`` with those that meet or overlap made one, separately for each ``within``."""
    earlier = Window.partitionBy(*within).orderBy("first_offset", "last_offset")
    reach = F.max("last_offset").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.withColumn("starts", F.when(F.col("first_offset") <= reach + 1, 0).otherwise(1))
    whole = starts.withColumn("whole", F.sum("starts").over(earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return whole.groupBy(*within, "whole").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("ignored").alias("ignored")
    ).drop("whole")


def mark_repeats(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per message key: its ``copies`` in ``messages``, and whether ``ranges`` already hold it (``seen``).

    Offsets are compared in chunks of 65,536, so no task holds a whole topic partition.
    """
    keys = messages.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies")).withColumn("chunk", offset_bucket(F.col("offset"), _BITS))
    start = F.shiftleft("chunk", _BITS)
    inside = (F.col("first_offset") < start + (1 << _BITS)) & (F.col("last_offset") >= start)
    saved = keys.select(*_SOURCE, "chunk").distinct().join(ranges, _SOURCE).where(inside)
    saved = saved.select(*_SOURCE, F.greatest("first_offset", start).alias("offset"), F.lit(0).cast("bigint").alias("copies"), "chunk", F.col("last_offset").alias("until"))
    rows = keys.withColumn("until", F.lit(None).cast("bigint")).unionByName(saved)
    so_far = Window.partitionBy(*_SOURCE, "chunk").orderBy("offset", "copies").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = F.coalesce(F.max("until").over(so_far) >= F.col("offset"), F.lit(False))
    return rows.withColumn("seen", seen).where("copies > 0").drop("until")


def extend_ranges(ranges: DataFrame, marked: DataFrame) -> DataFrame:
    """``ranges`` with the keys of :func:`mark_repeats`; ranges that meet become one.

    ``ignored`` counts the rows that repeated a message of the range.
    """
    in_chunk = Window.partitionBy(*_SOURCE, "chunk").orderBy("offset")
    runs = marked.withColumn("run", F.col("offset") - F.row_number().over(in_chunk)).groupBy(*_SOURCE, "chunk", "run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum(F.col("copies") - F.when(F.col("seen"), 0).otherwise(1)).alias("ignored"),
    )
    return join_ranges(ranges.unionByName(runs.drop("chunk", "run")), _SOURCE)


def first_reads(messages: DataFrame, marked: DataFrame, broadcast_rows: int = 100_000) -> DataFrame:
    """``messages`` without those already seen, and with one copy of the others.

    ``marked`` comes from :func:`mark_repeats`. The keys of repeats are checkpointed, so
    whoever reads the result doesn't mark all messages again. Without repeats ``messages``
    are returned as they are; the keys are broadcast only while they are at most
    ``broadcast_rows``.
    """
    checkpoint_root(messages.sparkSession)
    repeats = marked.where("seen or copies > 1").select(*MESSAGE_KEY, "seen").checkpoint()
    count = repeats.count()
    if not count:
        return messages
    if count <= broadcast_rows:
        repeats = F.broadcast(repeats)
    copied = messages.join(repeats.where("not seen"), MESSAGE_KEY, "left_semi").dropDuplicates(MESSAGE_KEY)
    return messages.join(repeats, MESSAGE_KEY, "left_anti").unionByName(copied)


def read_ranges(spark: SparkSession, path: str | None) -> DataFrame:
    """Ranges saved at ``path``; none without a path."""
    return spark.read.schema(RANGES).parquet(path) if path else small_table(spark, [], RANGES)


def take_first_reads(messages: DataFrame, before: str | None, after: str) -> DataFrame:
    """The messages not yet read by the ranges saved at ``before``; the extended ranges go to ``after``.

    ``after`` is replaced, so a batch that is run again gives the same messages.
    """
    spark = messages.sparkSession
    ranges = read_ranges(spark, before)
    kept = [offset_blocks(messages).persist()]
    try:
        blocks = mark_blocks(kept[0], ranges).persist()
        kept.append(blocks)
        plain, crowded = blocks.where("not crowded"), blocks.where("crowded")
        repeats, extended = repeated_in_blocks(plain), ranges.unionByName(ranges_of_blocks(plain))
        if not crowded.isEmpty():
            inside = messages.select(*MESSAGE_KEY, offset_bucket(F.col("offset"), 6).alias("block")).join(crowded, _BLOCK, "left_semi")
            marked = mark_repeats(inside, ranges).persist()
            kept.append(marked)
            repeats, extended = repeats.unionByName(marked.select(repeats.columns)), extend_ranges(extended, marked)
        else:
            extended = join_ranges(extended, _SOURCE)
        fresh = first_reads(messages, repeats)
        extended.coalesce(1).write.mode("overwrite").parquet(after)
    finally:
        for rows in kept:
            rows.unpersist()
    return fresh


def next_offsets(ranges: DataFrame) -> dict[str, dict[str, int]]:
    """Per topic and partition the offset after the last one read, as a topic reader's ``startingOffsets`` take it."""
    rows = ranges.groupBy(*_SOURCE).agg(F.max("last_offset").alias("last")).collect()  # one row per topic partition
    return {t: {str(r.partition): r.last + 1 for r in rows if r.topic == t} for t in sorted({r.topic for r in rows})}
