"""Exact running totals over a global order, without one task holding all rows.

``sum(x) OVER (ORDER BY ...)`` with no partition moves every row to a single
partition. Here the order is cut into nested buckets that follow it, for
example the hour, then the 5-second window, then a byte prefix of the user
name. Bucket totals are small tables; their exclusive running sums are the
offsets, each level partitioned by the level above, and each row adds its
offset to a running sum inside its own finest bucket. Only the coarsest
bucket totals (one row per hour) pass through one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from editstream.session import checkpoint_root


def text_prefix(col: Column, nbytes: int = 2) -> Column:
    """The first ``nbytes`` UTF-8 bytes of a string, ordered like the string.

    Spark compares strings and binaries as unsigned bytes, so the prefix
    never orders two strings the other way round. Null becomes empty bytes,
    which sort first, as a null string does.
    """
    return F.coalesce(F.substring(F.encode(col, "UTF-8"), 1, nbytes), F.lit(b"").cast("binary"))


def hour_of(ts: Column) -> Column:
    """The epoch-aligned hour holding a timestamp, as microseconds."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(3_600_000_000))


def offset_bucket(offset: Column, bits: int = 16) -> Column:
    """Fixed-size ranges of consecutive offsets."""
    return F.shiftright(offset, bits)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key column."""
    if not keys:
        raise ValueError("a bucket join needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def running_total(
    df: DataFrame,
    *,
    value: str,
    order: Sequence[str],
    buckets: Sequence[Column],
    out: str = "running_total",
    partition_by: Sequence[str] = (),
    materialize: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all earlier rows.

    Rows are ordered by ``order`` (ascending); the total restarts for each
    distinct ``partition_by``. ``buckets`` go from coarse to fine and must
    follow the order: sorting by the buckets never puts a later row before an
    earlier one. Totals are taken per bucket at every level; the coarsest
    level's running sum is the only step without a partition, and each finer
    level is partitioned by the level above it. Ties in ``order`` are broken
    arbitrarily, as in SQL.

    The input is read more than once, so with ``materialize`` it is
    checkpointed once to the shared checkpoint folder and the work that
    produced it runs once. Pass ``False`` for an input that is already
    persisted or cheap to read.
    """
    if not buckets:
        raise ValueError("a running total needs at least one bucket level")
    parts = list(partition_by)
    if materialize and not df.isStreaming:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    names = [f"_b{i}" for i in range(len(buckets))]
    rows = df.select("*", *[b.alias(n) for b, n in zip(buckets, names)])
    totals = [rows.groupBy(*parts, *names).agg(F.sum(value).alias("_s"))]
    for level in range(len(names) - 1, 0, -1):
        totals.insert(0, totals[0].groupBy(*parts, *names[:level]).agg(F.sum("_s").alias("_s")))
    upto = (Window.unboundedPreceding, Window.currentRow)
    w0 = Window.partitionBy(*parts).orderBy(names[0]).rowsBetween(*upto)
    offsets = totals[0].select(*parts, names[0], (F.sum("_s").over(w0) - F.col("_s")).alias("_o"))
    for level in range(1, len(names)):
        w = Window.partitionBy(*parts, *names[:level]).orderBy(names[level]).rowsBetween(*upto)
        above = offsets.withColumnRenamed("_o", "_up")
        offsets = join_null_safe(totals[level], above, parts + names[:level]).select(
            *parts, *names[: level + 1], (F.col("_up") + F.sum("_s").over(w) - F.col("_s")).alias("_o")
        )
    w_rows = Window.partitionBy(*parts, *names).orderBy(*order).rowsBetween(*upto)
    joined = join_null_safe(rows, offsets, parts + names)
    result = joined.withColumn(out, (F.col("_o") + F.sum(value).over(w_rows)).cast("bigint"))
    return result.drop(*names, "_o")


def window_user_running_total(counts: DataFrame, *, value: str = "edits", out: str = "running_total",
                              partition_by: Sequence[str] = (), materialize: bool = True) -> DataFrame:
    """Running total over rows ordered by ``(window_start, user_name)``."""
    return running_total(
        counts,
        value=value,
        order=["window_start", "user_name"],
        buckets=[hour_of(F.col("window_start")), F.col("window_start"), text_prefix(F.col("user_name"))],
        out=out,
        partition_by=partition_by,
        materialize=materialize,
    )


def running_sum_in_order(rows: DataFrame, value: str, part: str, starts: dict[int, int], out: str) -> DataFrame:
    """Running sums of sorted, persisted rows, without another shuffle.

    ``part`` holds each row's partition, and ``starts`` the sum of ``value`` over all
    earlier partitions. Rows keep their order.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = starts[batch[part][0].as_py()] if total is None else total
                sums = total + np.cumsum(batch[value].to_numpy())
                total = int(sums[-1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], names=[*batch.schema.names, out])

    return rows.mapInArrow(add, StructType([*rows.schema.fields, StructField(out, LongType())]))
