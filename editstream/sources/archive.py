"""The typed edit archive written by earlier structuring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_KEY = ["partition", "offset"]


def read_edit_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive table as stored."""
    return spark.read.parquet(path)


def archive_edits(archive: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct (partition, offset) edit of the archive.

    The archive is written at least once, so an edit can appear more than
    once, always with equal values. ``columns`` narrows the rows before the copies
    are removed, so the shuffle carries only what the job reads.
    """
    if columns is not None:
        keep = list(dict.fromkeys(ARCHIVE_KEY + columns))
        archive = archive.select(*keep)
    # Copies are equal in every column, so a distinct over the projection keeps
    # one row per key; it plans as a hash aggregate with a map-side combine.
    return archive.distinct()
