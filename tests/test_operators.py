"""Operators on small made-up inputs, against brute force."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from editstream.operators.running import running_total, text_prefix
from editstream.operators.sessions import gap_sessions

EPOCH = datetime(2024, 5, 6, tzinfo=timezone.utc)


def test_gap_sessions_edges(spark):
    # Made-up clocks: a gap of exactly 30 s joins, 30 s and 1 us splits, ties,
    # and a long chain of edits 20 s apart that spans many cells.
    us = timedelta(microseconds=1)
    rows = [("a", EPOCH), ("a", EPOCH + timedelta(seconds=30)), ("a", EPOCH + timedelta(seconds=60) + us),
            ("a", EPOCH + timedelta(seconds=60) + us), ("b", EPOCH)]
    rows += [("c", EPOCH + timedelta(seconds=20 * i)) for i in range(200)]
    rows += [("c", EPOCH + timedelta(seconds=20 * 199 + 31))]
    rows += [(None, EPOCH), (None, EPOCH + timedelta(seconds=5))]
    df = spark.createDataFrame(rows, "user_name string, ts timestamp")
    got = {(r["user_name"], r["session_start"], r["session_end"], r["edits"])
           for r in gap_sessions(df, key="user_name", clock="ts").collect()}

    def brute():
        out = set()
        by_user = {}
        for u, t in rows:
            by_user.setdefault(u, []).append(t)
        for u, ts in by_user.items():
            ts.sort()
            start = prev = ts[0]
            n = 0
            for t in ts:
                if t - prev > timedelta(seconds=30):
                    out.add((u, start, prev, n))
                    start, n = t, 0
                prev = t
                n += 1
            out.add((u, start, prev, n))
        return out

    def naive(s):
        return {(u, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for u, a, b, n in s}

    assert naive(got) == {(u, a.astimezone(timezone.utc).replace(tzinfo=None), b.astimezone(timezone.utc).replace(tzinfo=None), n) for u, a, b, n in brute()}


def test_running_total_matches_a_sorted_cumsum(spark):
    random.seed(3)
    # Made-up rows: one hot window holding a third of them, user names with
    # shared prefixes, empty names and non-Latin names.
    names = ["", "a", "ab", "abc", "Ab", "b", "é", "漢字", "zz", " lead"] + [f"u{i}" for i in range(40)]
    rows = []
    for i in range(3000):
        window = 0 if i % 3 == 0 else random.randint(1, 50)
        rows.append((window, f"{random.choice(names)}#{i}", random.randint(1, 5)))
    df = spark.createDataFrame(rows, "w long, user_name string, edits long")
    out = running_total(df, value="edits", order=["w", "user_name"], buckets=[F.floor(F.col("w") / 7), F.col("w"), text_prefix(F.col("user_name"))])
    got = sorted((r["w"], r["user_name"].encode(), r["running_total"]) for r in out.collect())
    total, expected = 0, []
    for w, u, e in sorted(rows, key=lambda r: (r[0], r[1].encode())):
        total += e
        expected.append((w, u.encode(), total))
    assert got == expected


def test_running_total_restarts_per_partition(spark):
    rows = [(seg, w, f"u{w}", 1) for seg in (0, 1) for w in range(10)]
    df = spark.createDataFrame(rows, "seg int, w long, user_name string, edits long")
    out = running_total(df, value="edits", order=["w", "user_name"],
                        buckets=[F.floor(F.col("w") / 4), F.col("w"), text_prefix(F.col("user_name"))],
                        partition_by=["seg"])
    got = sorted((r["seg"], r["w"], r["running_total"]) for r in out.collect())
    assert got == [(seg, w, w + 1) for seg in (0, 1) for w in range(10)]
