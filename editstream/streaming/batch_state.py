"""Per-batch progress kept beside a streaming checkpoint.

A running total over a stream is a number carried from one micro-batch to
the next. Batch ``b`` reads the progress saved for ``b - 1`` (nothing before the
first batch), writes its output, then saves its own. A batch that is
replayed after a failure has the same id and rows, so it overwrites the same
output and the same progress: the steps are idempotent and nothing is counted
twice. Readers take only batches whose total is saved.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from editstream.session import small_table
from editstream.streaming.merging import read_output

_PROGRESS = """total bigint, closed bigint, clocks array<struct<topic: string, partition: int, clock: bigint>>,
               ranges string, windows string, heard double"""


@dataclass(frozen=True)
class Progress:
    """How far a stream has come after a batch.

    ``closed`` is the time up to which windows are closed and ``clocks`` the latest time
    of each topic partition, both in microseconds; ``ranges`` and ``windows`` are the
    folders with the offsets read and the open windows; ``heard`` is when the last
    message came, in seconds.
    """

    total: int = 0
    closed: int = -(2**62)
    clocks: dict[tuple[str | None, int], int] = field(default_factory=dict)
    ranges: str | None = None
    windows: str | None = None
    heard: float = 0.0


class BatchTotals:
    """Saved progress in ``folder``, one small file per batch id."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def progress(self, spark: SparkSession, batch_id: int) -> Progress:
        """The progress saved for a batch."""
        try:
            row = spark.read.schema(_PROGRESS).parquet(self._path(batch_id)).first()
        except Exception as exc:
            raise RuntimeError(f"no total saved for batch {batch_id}; the checkpoint and totals disagree") from exc
        return Progress(row.total, row.closed, {(c.topic, c.partition): c.clock for c in row.clocks}, row.ranges, row.windows, row.heard)

    def carry(self, spark: SparkSession, batch_id: int) -> int:
        """The total after batch ``batch_id - 1``; 0 before the first batch."""
        return self.progress(spark, batch_id - 1).total if batch_id else 0

    def save(self, spark: SparkSession, batch_id: int, after: Progress) -> None:
        clocks = [{"topic": topic, "partition": partition, "clock": clock} for (topic, partition), clock in after.clocks.items()]
        row = (int(after.total), after.closed, clocks, after.ranges, after.windows, after.heard)
        small_table(spark, [row], _PROGRESS).coalesce(1).write.mode("overwrite").parquet(self._path(batch_id))

    def saved_batches(self, spark: SparkSession) -> list[int]:
        """Batch ids whose total is saved, for inspecting a run."""
        try:
            ids = spark.read.parquet(self.folder).select("batch_id").distinct().collect()
        except Exception:
            return []
        return sorted(int(r["batch_id"]) for r in ids)

    def last(self, spark: SparkSession) -> Progress:
        """The progress of the latest saved batch, to go on from with another checkpoint."""
        return self.progress(spark, self.saved_batches(spark)[-1])

    def committed(self, spark: SparkSession) -> DataFrame:
        """The ids of batches whose total is saved, as a frame."""
        return spark.read.parquet(self.folder).select("batch_id").distinct()


def read_committed(spark: SparkSession, output: str, totals: BatchTotals) -> DataFrame:
    """Rows of the batches in ``output`` whose totals are saved, merged or not.

    A semi join against the saved totals, so the list of batches never comes
    to the driver however long the stream has run.
    """
    return read_output(spark, output, totals.committed(spark))
