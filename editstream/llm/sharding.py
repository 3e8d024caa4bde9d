"""Exact uniform sharding through a hypergeometric communication matrix.

A uniform shuffle sends each input partition's rows to the shards in numbers that
follow a multivariate hypergeometric law. Those numbers are drawn first, as one
matrix of partitions by blocks; each partition then deals its rows out in a random
order by its matrix row, and each block is permuted again after the exchange. The
result is a uniform permutation in which every shard has its exact size.

A shard is made of blocks of at most ``block_rows`` rows, so no task sorts a whole
shard. Only counts reach the driver: one per partition and block.

All rows take part, repeated, null and empty ones included; columns are carried
along. Shard sizes differ by one row at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editstream.llm.common import fresh_name, written


#: numpy draws from fewer rows than this only.
MOST_ROWS = 10**9


def drawn(draw: np.random.Generator, left: np.ndarray, size: int) -> np.ndarray:
    """How many of ``size`` rows, drawn without replacement, come from each of the groups ``left``.

    From too many rows for numpy, each row is taken with the same chance first. Whatever
    number that gives, all sets of so many rows are as likely; the surplus is then drawn
    from the rows taken, or what is missing from the others, in the same way.
    """
    if size == 0:
        return np.zeros_like(left)
    if left.sum() < MOST_ROWS:
        return draw.multivariate_hypergeometric(left, size, method="marginals")
    taken = draw.binomial(left, size / left.sum())
    surplus = int(taken.sum() - size)
    return taken - drawn(draw, taken, surplus) if surplus > 0 else taken + drawn(draw, left - taken, -surplus)


def communication_matrix(sizes: np.ndarray, capacities: np.ndarray, seed: int) -> np.ndarray:
    """Rows of each partition (down) that go to each block (across), drawn exactly."""
    draw, left = np.random.default_rng(seed), capacities.copy()
    matrix = np.zeros((len(sizes), len(left)), np.int64)
    for at, size in enumerate(sizes):
        matrix[at] = drawn(draw, left, size)
        left -= matrix[at]
    return matrix


def block_sizes(rows: int, shards: int, block_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each block: its shard, the first slot in the shard, and its rows."""
    shard, first, size = [], [], []
    for number in range(shards):
        own = rows // shards + (number < rows % shards)
        cuts = np.linspace(0, own, max(1, -(-own // block_rows)) + 1).astype(np.int64)
        shard += [number] * (len(cuts) - 1)
        first += cuts[:-1].tolist()
        size += np.diff(cuts).tolist()
    return np.array(shard), np.array(first), np.array(size)


def shuffle_to_shards(df: DataFrame, shards: int, seed: int = 0, block_rows: int = 1_000_000) -> DataFrame:
    """``df`` with integer column ``shard`` and long column ``slot``, gapless from 0 in each shard.

    Columns of those names in ``df`` are replaced. The rows are written once to the
    shared work folder, so both passes see the same partitions and order.
    """
    part, row = fresh_name(df, "part_"), fresh_name(df, "row_")
    numbered = df.drop("shard", "slot").withColumn(row, F.monotonically_increasing_id())
    # The upper bits number the partition, the lower 33 the row in it.
    rows = written(numbered.withColumn(part, F.shiftright(row, 33)).withColumn(row, F.col(row).bitwiseAND((1 << 33) - 1)), "shard-input")
    sizes = dict(sorted((r[0], r[1]) for r in rows.groupBy(part).count().toLocalIterator()))
    shard, first, capacity = block_sizes(sum(sizes.values()), shards, block_rows)
    matrix = communication_matrix(np.array(list(sizes.values()), np.int64), capacity, seed)
    plan = df.sparkSession.sparkContext.broadcast(dict(zip(sizes, matrix, strict=True)))

    @F.arrow_udf("int")
    def deal(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        held, order = None, np.empty(0, np.int32)
        for batch in batches:
            parts, at = (column.to_numpy() for column in batch)
            out = np.empty(len(parts), np.int32)
            for number in np.unique(parts):
                if number != held:
                    counts = plan.value[number]
                    order = np.random.default_rng([seed, number]).permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))
                    held = number
                mine = parts == number
                out[mine] = order[at[mine]]
            yield pa.array(out)

    block = fresh_name(df, "block_")
    # Sorting by a hash of the row's number permutes a block alike on every attempt.
    again = Window.partitionBy(block).orderBy(F.xxhash64(F.lit(seed), part, row), part, row)
    dealt = rows.withColumn(block, deal(part, row)).withColumn("slot", (F.row_number().over(again) - 1).cast("long"))
    start = fresh_name(df, "start_")
    blocks = df.sparkSession.createDataFrame(pd.DataFrame({block: np.arange(len(shard), dtype=np.int32), "shard": shard.astype(np.int32), start: first}))
    # One row per block of a million rows: a table of this size is safe to broadcast.
    placed = dealt.join(F.broadcast(blocks), block).withColumn("slot", F.col("slot") + F.col(start))
    return placed.select(*rows.drop(part, row).columns, "shard", "slot")


def shard_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's shard among forty and its slot there, by an exact uniform shuffle."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_to_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
