"""Ranges of offsets read, against a plain set of offsets."""

from __future__ import annotations

import random

from editstream.operators import offset_ranges
from editstream.operators.offset_ranges import RANGES, extend_ranges, mark_repeats, next_offsets, take_first_reads


def test_every_message_is_taken_once(spark, tmp_path):
    rng = random.Random(4)
    read, delivered, before = set(), [], None
    for batch in range(4):
        # Offsets around the border of a chunk, with gaps, copies and repeats of earlier batches.
        rows = [("t", rng.randint(0, 1), 65_536 * rng.randint(1, 3) + rng.randint(-12, 12), "x" * 5) for _ in range(60)]
        rows += rng.sample(delivered, min(len(delivered), 30))
        after = str(tmp_path / f"ranges-{batch}")
        messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string")
        for _ in range(2):  # a batch that is run again gives the same
            fresh = [tuple(r)[:3] for r in take_first_reads(messages, before, after).select(*messages.columns).collect()]
            assert sorted(fresh) == sorted({r[:3] for r in rows} - read)
        read |= {r[:3] for r in rows}
        delivered += rows
        before = after
    ranges = spark.read.parquet(before).collect()
    held = [(r.topic, r.partition, o) for r in ranges for o in range(r.first_offset, r.last_offset + 1)]
    assert sorted(held) == sorted(read)
    assert not {(r.partition, r.last_offset + 1) for r in ranges} & {(r.partition, r.first_offset) for r in ranges}
    for r in ranges:
        inside = [d for d in delivered if d[1] == r.partition and r.first_offset <= d[2] <= r.last_offset]
        assert r.ignored == len(inside) - (r.last_offset - r.first_offset + 1)
    assert next_offsets(spark.read.parquet(before)) == {"t": {str(p): max(o for _, q, o in read if q == p) + 1 for p in (0, 1)}}


def test_long_ranges_stay_one_row(spark):
    ranges = spark.createDataFrame([("t", 0, 0, 10_000_000, 0)], RANGES)
    messages = spark.createDataFrame([("t", 0, o) for o in (5, 9_999_999, 10_000_001, 10_000_003)], "topic string, partition int, offset bigint")
    marked = mark_repeats(messages, ranges)
    assert {r.offset: r.seen for r in marked.collect()} == {5: True, 9_999_999: True, 10_000_001: False, 10_000_003: False}
    assert sorted(tuple(r)[2:] for r in extend_ranges(ranges, marked).collect()) == [(0, 10_000_001, 2), (10_000_003, 10_000_003, 0)]


def test_first_reads_do_not_mark_the_messages_again(spark, tmp_path):
    messages = spark.createDataFrame([("t", 0, o) for o in (1, 2, 2, 3)], "topic string, partition int, offset bigint")
    fresh = take_first_reads(messages, None, str(tmp_path / "ranges"))
    assert sorted(r.offset for r in fresh.collect()) == [1, 2, 3]
    # Marking takes a window over the offsets of a chunk.
    assert "Window" not in fresh._jdf.queryExecution().executedPlan().toString()


def test_single_offsets_are_compared_only_where_a_message_came_three_times(spark, tmp_path, monkeypatch):
    compared = []
    monkeypatch.setattr(offset_ranges, "mark_repeats", lambda rows, ranges: compared.append(rows.count()) or mark_repeats(rows, ranges))
    columns = "topic string, partition int, offset bigint"
    once = [("t", 0, o) for o in range(1_000) if o != 130]
    for name, extra, expected in (("twice", [5, 63, 64], []), ("thrice", [5, 5, 700], [66])):
        compared.clear()
        messages = spark.createDataFrame(once + [("t", 0, o) for o in extra], columns)
        fresh = take_first_reads(messages, None, str(tmp_path / name))
        assert sorted(r.offset for r in fresh.collect()) == [o for _, _, o in once]
        assert compared == expected
        ranges = sorted(tuple(r)[2:] for r in spark.read.schema(RANGES).parquet(str(tmp_path / name)).collect())
        assert ranges == [(0, 129, sum(o < 130 for o in extra)), (131, 999, sum(o > 130 for o in extra))]


def test_blocks_with_one_gap_at_either_end(spark, tmp_path):
    messages = spark.createDataFrame([("t", 0, o) for o in range(512) if o not in (192, 319)], "topic string, partition int, offset bigint")
    take_first_reads(messages, None, str(tmp_path / "ranges"))
    ranges = sorted(tuple(r)[2:] for r in spark.read.schema(RANGES).parquet(str(tmp_path / "ranges")).collect())
    assert ranges == [(0, 191, 0), (193, 318, 0), (320, 511, 0)]
