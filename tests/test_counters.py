"""Counter repair against a plain walk over all lines, for chunks of any size."""

from __future__ import annotations

import random

import pytest

from editstream.operators.counters import repair_counter

WRAP = 1 << 32


def walk(counts):
    last, total, out = None, 0, []
    for i, count in enumerate(counts):
        if last is None:
            replayed, added = False, count % WRAP
        else:
            on, back, anew = (count - last) % WRAP, (last - count) % WRAP, count % WRAP
            replayed = count in counts[max(0, i - 20):i] or (back < on and back < anew)
            added = 0 if replayed else min(on, anew)
        last = last if replayed else count
        total += added
        out.append((count, replayed, added, total))
    return out


def made_up_counts(rng):
    """Invented counter lines: rising, with replays, restarts from zero, small steps back and wrap-around."""
    counts, now = [], rng.choice([0, 5, (1 << 31) - 60])
    for _ in range(200):
        event = rng.random()
        if event < 0.05 and counts:
            counts.extend(counts[-rng.randint(1, 8):])
        elif event < 0.08:
            now = rng.randint(0, 3)
        elif event < 0.12:
            counts.append(now - rng.randint(1, 40))
        now += rng.randint(1, 4)
        counts.append((now + (1 << 31)) % WRAP - (1 << 31))
    return [(c + (1 << 31)) % WRAP - (1 << 31) for c in counts]


@pytest.mark.parametrize("chunk", [7, 50_000])
def test_repair_equals_a_plain_walk(spark, chunk):
    rng = random.Random(chunk)
    producers = {p: made_up_counts(rng) for p in range(4)}
    rows = [("t", p, i * 3000 + 7, c) for p, counts in producers.items() for i, c in enumerate(counts)]
    rng.shuffle(rows)
    lines = spark.createDataFrame(rows, "topic string, partition int, offset bigint, count_n bigint")
    found = repair_counter(lines, partition=["topic", "partition"], order="offset", chunk=chunk).orderBy("partition", "offset").collect()
    for p, counts in producers.items():
        assert [(r.count_n, r.replayed, r.added, r.total) for r in found if r.partition == p] == walk(counts)
    assert repair_counter(lines.limit(0), partition=["topic", "partition"], order="offset", chunk=chunk).count() == 0
