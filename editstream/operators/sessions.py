"""Activity sessions: runs of edits separated by at most a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editstream.operators.running import join_null_safe
from editstream.operators.windows import MICROS_PER_SECOND


def gap_sessions(df: DataFrame, *, key: str, clock: str, gap_seconds: int = 30) -> DataFrame:
    """One row per session: ``key, session_start, session_end, edits``.

    Two consecutive edits of a key are in the same session when their clocks
    differ by at most ``gap_seconds``. The timeline of each key is cut into
    cells one gap wide: the edit before a point, if it is within the gap, lies
    in the point's own cell or the one before, so session starts are found
    inside (key, cell) partitions with the previous cell's last clock as the
    carry. Each point then takes the latest start at or before it, again
    inside its cell, with the latest start of the earlier cells carried from a
    small per-cell table. No task ever holds all edits of one key; the widest
    partition is one key's edits within one gap. Rows with a null clock are
    left out.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    points = (
        df.where(F.col(clock).isNotNull())
        .select(F.col(key).alias("_k"), F.unix_micros(F.col(clock)).alias("_t"))
        .withColumn("_c", F.floor(F.col("_t") / F.lit(gap)).cast("bigint"))
    )
    cell_last = points.groupBy("_k", "_c").agg(F.max("_t").alias("_hi"))
    before = cell_last.select("_k", (F.col("_c") + 1).alias("_c"), F.col("_hi").alias("_prev_hi"))
    in_cell = Window.partitionBy("_k", "_c").orderBy("_t")
    marked = join_null_safe(points, before, ["_k", "_c"], how="left")
    marked = marked.withColumn("_prev", F.coalesce(F.lag("_t").over(in_cell), F.col("_prev_hi")))
    marked = marked.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap), F.col("_t"))
    )
    upto = in_cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_local", F.max("_start").over(upto))
    cell_starts = marked.groupBy("_k", "_c").agg(F.max("_start").alias("_cs"))
    earlier_cells = Window.partitionBy("_k").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carry = cell_starts.select("_k", "_c", F.max("_cs").over(earlier_cells).alias("_carry"))
    placed = join_null_safe(marked, carry, ["_k", "_c"], how="left").withColumn(
        "_s", F.coalesce(F.col("_local"), F.col("_carry"))
    )
    sessions = placed.groupBy("_k", "_s").agg(
        F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.count(F.lit(1)).alias("edits")
    )
    return sessions.select(
        F.col("_k").alias(key),
        F.timestamp_micros("_lo").alias("session_start"),
        F.timestamp_micros("_hi").alias("session_end"),
        "edits",
    )
