"""Locating the input tables of a jobs folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editstream.sources.archive import read_edit_archive
from editstream.sources.topic import read_captured_topic


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw edit topic (JSON envelopes)."""
    return read_captured_topic(spark, table_path(tables_dir, "feed_messages"))


def line_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delimited ``channel,user`` topic."""
    return read_captured_topic(spark, table_path(tables_dir, "line_messages"))


def counter_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic a counting job printed ``Count: N`` lines to."""
    return read_captured_topic(spark, table_path(tables_dir, "counter_output"))


def edit_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edits written earlier."""
    return read_edit_archive(spark, table_path(tables_dir, "edit_archive"))
