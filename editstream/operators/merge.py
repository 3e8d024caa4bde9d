"""Upserting rows into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(base: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` plus the rows of ``base`` whose key ``incoming`` lacks.

    Both sides must already hold one row per key. The result has the columns
    of ``base`` in its order; merging the same ``incoming`` again changes
    nothing.
    """
    kept = base.join(incoming.select(*keys), list(keys), "left_anti")
    return incoming.select(*base.columns).unionByName(kept)
