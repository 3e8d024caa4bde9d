"""Event-time windows: tumbling and sliding counts per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def tumbling_start(clock: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``clock``.

    Pure arithmetic on microseconds, so it is independent of the session
    time zone and stays inside generated code.
    """
    micros = F.unix_micros(clock)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND)))


def millis_clock(time_ms: Column) -> Column:
    """A timestamp clock from epoch milliseconds; null beyond what a timestamp can hold."""
    return F.when(F.abs(time_ms) < F.lit(9_000_000_000_000_000), F.timestamp_millis(time_ms))


def window_counts(
    edits: DataFrame,
    *,
    clock: str = "timestamp",
    key: str = "user_name",
    seconds: int = 5,
    first_of: str | None = "channel",
    order: Sequence[str] = ("timestamp", "partition", "offset"),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Edits per key and tumbling window: ``window_start, key, [first_of], edits``.

    ``first_of`` carries that column from the earliest edit of the group by
    ``order`` (null when that edit has none); it is never a grouping key. The
    aggregation is partial on the map side, so a hot key is combined before
    the shuffle.
    """
    grouped = edits.groupBy(tumbling_start(F.col(clock), seconds).alias("window_start"), F.col(key))
    aggs = [F.count(F.lit(1)).alias("edits"), *extra_aggs]
    if first_of is not None:
        # The least (order..., value) struct carries the value of the earliest
        # edit; order columns identify an edit, so the value never breaks a tie.
        earliest = F.min(F.struct(*[F.col(c) for c in order], F.col(first_of).alias("_value")))
        aggs.insert(0, earliest.alias("_earliest"))
        counted = grouped.agg(*aggs)
        rest = [c for c in counted.columns if c != "_earliest"]
        return counted.select(*rest[:2], F.col("_earliest._value").alias(first_of), *rest[2:])
    return grouped.agg(*aggs)


def sliding_counts(
    edits: DataFrame,
    *,
    clock: str = "timestamp",
    key: str = "user_name",
    length_seconds: int = 60,
    slide_seconds: int = 5,
) -> DataFrame:
    """Edits per key in windows of ``length_seconds`` that start every ``slide_seconds``.

    Edits are first counted per key and slide-length step, then each step is
    spread over the windows that contain it, so the fan-out works on counts
    rather than rows. ``length_seconds`` must be a multiple of ``slide_seconds``.
    """
    if length_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    steps = length_seconds // slide_seconds
    per_step = edits.groupBy(
        tumbling_start(F.col(clock), slide_seconds).alias("_step"), F.col(key)
    ).agg(F.count(F.lit(1)).alias("_n"))
    # A step starting at s lies in the windows starting at s, s - slide, ...
    spread = per_step.select(
        F.col(key),
        F.col("_n"),
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(steps - 1)),
                lambda i: F.timestamp_micros(
                    F.unix_micros(F.col("_step")) - i.cast("bigint") * F.lit(slide_seconds * MICROS_PER_SECOND)
                ),
            )
        ).alias("window_start"),
    )
    counted = spread.groupBy("window_start", key).agg(F.sum("_n").alias("edits"))
    return counted.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {length_seconds} SECONDS")).alias("window_end"),
        key,
        "edits",
    )
