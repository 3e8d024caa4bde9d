"""Line deduplication by overlapping three-line windows.

Every run of three consecutive lines with visible characters is a window. Where
the same window occurs again, in any document or later in the same one, its lines
are removed there; lines of several such windows are removed once. The first
occurrence, by document id, then text hash and position, is no reason to remove.

Blank lines are kept and don't part windows. Texts with fewer than three visible
lines, empty and null texts stay as they are. Rows that repeat both id and text
count as one document and all get its result. Other columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.llm.common import fresh_name, text_key, written


def with_value(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, even inside nested lambdas."""
    return F.transform(F.array(value), use)[0]


def line_windows(text: Column, size: int) -> Column:
    """Array of windows: line position of the first and last line, and two hashes."""
    lines = F.filter(
        F.transform(F.split(text, "\n", -1), lambda line, at: F.struct(at.alias("at"), line.alias("line"))),
        lambda x: x["line"].rlike(r"\S"),
    )

    def windows(kept: Column) -> Column:
        def window(i: Column) -> Column:
            part = [kept[i + k] for k in range(size)]
            texts = [x["line"] for x in part]
            return F.struct(F.array(*[x["at"] for x in part]).alias("at"), F.xxhash64(*texts).alias("h1"), F.xxhash64(*texts[::-1], F.lit(size)).alias("h2"))

        return F.when(F.size(kept) >= size, F.transform(F.sequence(F.lit(0), F.size(kept) - size), window))

    return with_value(lines, windows)


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 3) -> DataFrame:
    """Per document with repeats: ``id, text_key`` and ``gone``, the line positions to remove."""
    found = docs.select(F.col(doc_id).alias("id"), text_key(F.col(text)).alias("text_key"), F.explode(line_windows(F.col(text), window)).alias("w"))
    found = written(found.select("id", "text_key", "w.*"), "line-windows")
    place = F.struct("id", "text_key", F.col("at")[0].alias("start"))
    # Written, so that the join below sees two plain shuffles and can split a hot window.
    again = found.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(F.col("first") != F.col("last"))
    again = written(again.drop("last"), "line-repeats")
    later = found.join(again, ["h1", "h2"]).where(place > F.col("first"))
    return later.select("id", "text_key", F.explode("at").alias("at")).groupBy("id", "text_key").agg(F.collect_set("at").alias("gone"))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 3, removed: str | None = None) -> DataFrame:
    """``docs`` with later occurrences of repeated windows cut from ``text``.

    ``removed`` names an optional column for the number of lines removed.
    """
    key, gone = fresh_name(docs, "text_key_"), fresh_name(docs, "gone_")
    marks = repeated_lines(docs, doc_id, text, window).select(F.col("id").alias(fresh_name(docs, "id_")), F.col("text_key").alias(key + "m"), F.col("gone").alias(gone))
    keyed = docs.withColumn(key, text_key(F.col(text)))
    joined = keyed.join(marks, F.col(key).eqNullSafe(F.col(key + "m")) & F.col(doc_id).eqNullSafe(F.col(fresh_name(docs, "id_"))), "left")
    left = with_value(F.split(text, "\n", -1), lambda lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone)), lambda at: lines[at]), "\n"))
    out = joined.withColumn(text, F.when(F.col(gone).isNull(), F.col(text)).otherwise(left))
    if removed:
        out = out.withColumn(removed, F.coalesce(F.size(gone), F.lit(0)))
    return out.select(*docs.columns, *([removed] if removed and removed not in docs.columns else []))


def line_dedup_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the text without repeated passages and the number of lines removed."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs, removed="n_lines_removed")
