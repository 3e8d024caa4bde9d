"""Prepares a text corpus for training: quality, repeated lines, near copies, benchmark leaks, pieces.

Each stage takes the session, the documents its predecessor kept and the folder of
tables, and returns the documents it keeps. All but the last return the columns of
``documents``; the last adds the piece ids of the text. ``run`` writes each stage's
result to the shared work folder and hands the reread table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.llm.common import written
from editstream.llm.decontaminate import remove_leaks
from editstream.llm.line_dedup import dedup_lines
from editstream.llm.quality_classifier import keep_wanted
from editstream.llm.simhash import keep_one
from editstream.llm.subword import encode_documents, vocabulary_path


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of characters brought in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return keep_wanted(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts later occurrences of repeated three-line passages."""
    return _recounted(dedup_lines(docs))


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts benchmark passages and drops documents that are mostly made of them."""
    return _recounted(remove_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")))


def pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Adds the piece ids of each text."""
    return encode_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", quality),
    ("line dedup", repeated_lines),
    ("SimHash near-dedup", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("SentencePiece encoding", pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), f"corpus-{name.lower().replace(' ', '-')}")
    return docs
