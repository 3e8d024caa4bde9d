"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, *, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most k rows per group and a hot
    group never lands whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, *, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` over the whole frame, numbered 1..k.

    Planned as a per-partition top-k and a merge of k rows per partition; the
    ranks are assigned on those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))
