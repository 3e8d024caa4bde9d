"""Exact shard sizes, whole results and uniformity of the shuffle."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from editstream.llm import sharding
from editstream.llm.sharding import communication_matrix, drawn, shuffle_to_shards


def test_matrix_margins():
    sizes, capacities = np.array([5, 0, 7, 3]), np.array([4, 4, 4, 3])
    matrix = communication_matrix(sizes, capacities, 1)
    assert (matrix.sum(axis=1) == sizes).all() and (matrix.sum(axis=0) == capacities).all()


def test_shards_are_exact_and_whole(spark):
    df = spark.range(0, 1003, 1, 7).select(F.col("id"), F.lit("a").alias("shard"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("part_"))
    for block_rows in (10, 10_000):
        rows = shuffle_to_shards(df, 9, seed=3, block_rows=block_rows).collect()
        assert sorted(r.id for r in rows) == list(range(1003)) and all(r.part_ == (r.id if r.id % 3 else None) for r in rows)
        sizes = Counter(r.shard for r in rows)
        assert sorted(sizes) == list(range(9)) and max(sizes.values()) - min(sizes.values()) <= 1
        assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(9) for i in range(sizes[s])]
    assert shuffle_to_shards(df.limit(0), 9).count() == 0
    assert shuffle_to_shards(df.limit(2), 9).count() == 2


def test_every_place_is_as_likely(spark):
    df = spark.range(0, 12, 1, 3)
    first = Counter()
    for seed in range(40):
        first.update(r.id // 4 for r in shuffle_to_shards(df, 3, seed).where("shard = 0").collect())
    assert all(35 <= n <= 72 for n in first.values())  # 160 / 3 from each input partition


def test_matrix_of_billions_of_rows():
    sizes, capacities = np.array([2_500_000_000, 0, 1_000_000_007, 3]), np.array([1_500_000_000, 2_000_000_000, 10])
    matrix = communication_matrix(sizes, capacities, 1)
    assert (matrix >= 0).all() and (matrix.sum(axis=1) == sizes).all() and (matrix.sum(axis=0) == capacities).all()


def test_draws_beyond_the_limit_follow_the_same_law(monkeypatch):
    monkeypatch.setattr(sharding, "MOST_ROWS", 0)
    draw = np.random.default_rng(4)
    found = Counter(int(drawn(draw, np.array([3, 2]), 2)[0]) for _ in range(10_000))
    assert all(abs(found[k] - n) < 250 for k, n in {0: 1000, 1: 6000, 2: 3000}.items())
