"""One continuous total from the lines of a counter that was restarted, replayed or wrapped around."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editstream.operators.running import offset_bucket, running_total
from editstream.session import checkpoint_root

WRAP = 1 << 32


def _follow(rows: pd.DataFrame) -> pd.DataFrame:
    """Walk one chunk of lines from the count that stood before it."""
    rows = rows.sort_values("line_no")
    before = rows["before"].iloc[0]
    last = None if pd.isna(before) else int(before)
    replayed, added, stood = [], [], []
    for count, seen in zip(rows["count_n"].tolist(), rows["seen"].tolist(), strict=True):
        on, back, anew = (count - (last or 0)) % WRAP, ((last or 0) - count) % WRAP, count % WRAP
        again = last is not None and (seen or back < min(on, anew))
        replayed.append(again)
        added.append(0 if again else anew if last is None else min(on, anew))
        last = last if again else count
        stood.append(last)
    return rows.assign(replayed=replayed, added=added, stood=stood).drop(columns=["seen", "before"])


def repair_counter(lines: DataFrame, *, partition: Sequence[str], order: str, recent: int = 20, chunk: int = 50_000) -> DataFrame:
    """Add ``replayed, added, total`` to counter lines with a 32-bit ``count_n``.

    A line is replayed when one of the ``recent`` lines before it has its count, or when
    it lies a shorter way back from the last count than ahead of it or of zero. Any other
    line adds the shorter of the ways from the last count and from zero, so restarts and
    wrap-around are bridged and ``total`` never falls. ``order`` must be unique per partition.

    What a line means depends on all lines before it. Chunks of ``chunk`` lines are walked
    side by side, each from the count that probably stood before it; the walk is repeated
    while a chunk turns out to have started from another count. As a rule that is never.
    """
    parts = list(partition)
    checkpoint_root(lines.sparkSession)
    one = lines.select(*parts, order, F.col("count_n").cast("bigint").alias("count_n"), F.lit(1).cast("bigint").alias("one"))
    rows = running_total(one, value="one", order=[order], buckets=[offset_bucket(F.col(order))], out="line_no", partition_by=parts).drop("one")
    same = Window.partitionBy(*parts, "count_n").orderBy("line_no")
    seen = F.coalesce(F.col("line_no") - F.lag("line_no").over(same) <= recent, F.lit(False))
    rows = rows.withColumn("seen", seen).withColumn("chunk", F.floor((F.col("line_no") - 1) / chunk)).checkpoint()

    keys = [*parts, "chunk"]
    earlier = Window.partitionBy(*parts).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)

    def carried(ends: DataFrame) -> DataFrame:
        return ends.select(*keys, F.last("end", ignorenulls=True).over(earlier).alias("before")).checkpoint()

    start = carried(rows.groupBy(*keys).agg(F.max_by("count_n", F.when(~F.col("seen"), F.col("line_no"))).alias("end")))
    schema = rows.drop("seen").schema.add("replayed", "boolean").add("added", "long").add("stood", "long")
    while True:
        walked = rows.join(start, keys).groupBy(*keys).applyInPandas(_follow, schema).checkpoint()
        found = carried(walked.groupBy(*keys).agg(F.max_by("stood", "line_no").alias("end")))
        moved = found.withColumnRenamed("before", "found").join(start, keys).where(~F.col("found").eqNullSafe(F.col("before")))
        if moved.isEmpty():
            break
        start = found
    return running_total(walked, value="added", order=["line_no"], buckets=[F.col("chunk")], out="total", partition_by=parts, materialize=False).select(
        *parts, order, "count_n", "replayed", "added", "total")
