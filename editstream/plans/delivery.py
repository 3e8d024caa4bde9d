"""Delivering a job's rows: a folder, a topic and the console."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from editstream.session import work_dir
from editstream.streaming.sinks import ConsoleSink, TopicSink


def stored(rows: DataFrame, job: str, target: str | None = None) -> DataFrame:
    """``rows`` written to the new folder ``target`` and read back.

    By default the folder lies below the shared checkpoint root.
    """
    target = target or work_dir(rows.sparkSession, job)
    rows.write.mode("errorifexists").parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def delivered(rows: DataFrame, job: str, *, order: Sequence[str], output: str | None = None,
              topic: TopicSink | None = None, console: ConsoleSink | None = None) -> DataFrame:
    """Store ``rows``, publish and print their ``line`` column in ``order``, and return them as stored."""
    out = stored(rows, job, output)
    lines = out.orderBy(*order)
    (topic or TopicSink(work_dir(rows.sparkSession, f"{job}-topic"))).write(lines, 0)
    (console or ConsoleSink()).write(lines, 0)
    return out


def printed(rows: DataFrame, job: str, console: ConsoleSink | None = None) -> DataFrame:
    """Store ``rows``, print their ``line`` column and return them as stored."""
    out = stored(rows, job)
    (console or ConsoleSink()).write(out, 0)
    return out
