"""Line deduplication against a plain Python version."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from editstream.llm.line_dedup import dedup_lines


def brute(docs, size=3):
    """Documents in order of id; ids are distinct."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda x: x[0]):
        lines = text.split("\n") if text is not None else []
        shown = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for k in range(len(shown) - size + 1):
            window = tuple(lines[i] for i in shown[k:k + size])
            if window in seen:
                gone |= set(shown[k:k + size])
            seen.add(window)
        out[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone) if text is not None else None
    return out


def test_against_brute_force(spark):
    rng = random.Random(4)
    docs = [(i, "\n".join(rng.choice(["a", "b", "c", "d e", "", " "]) for _ in range(rng.randint(0, 14)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "\n\n\n"), (103, "x\n" * 3000)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, gone_ int").repartition(5)
    assert {r.doc_id: r.text for r in dedup_lines(df).collect()} == brute(docs)
    assert dedup_lines(df).columns == df.columns


def test_repeated_rows_and_empty_tables(spark):
    same = "one\ntwo\nthree"
    df = spark.createDataFrame([(1, same), (1, same), (None, "p\nq\nr\ns"), (2, same + "\nfour"), (3, "p\nq\nr")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.text, r.n) for r in dedup_lines(df, removed="n").collect())
    assert rows == [(0, "p\nq\nr\ns", 0), (1, same, 0), (1, same, 0), (2, "four", 3), (3, "", 3)]
    assert dedup_lines(df.where(F.lit(False))).count() == 0
