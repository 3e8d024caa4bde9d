"""The run-length index and the removal of repeats against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from editstream.llm.exact_repeats import _shared_names, named_runs, remove_repeats, repeated_spans, window_names
from editstream.llm.run_index import RunIndex


def test_index_finds_the_least_owner():
    rng = random.Random(9)
    for turn in range(200):
        length, letters = rng.randint(2, 6), (b"ab", b"abc\x00\xf4")[turn % 2]
        strings = list({bytes(rng.choice(letters) for _ in range(rng.randint(length, 14))) for _ in range(rng.randint(1, 9))})
        owners = np.array([rng.randint(0, 50) for _ in strings])
        streamed = [*strings[:4], bytes(rng.choice(b"".join(strings)) for _ in range(9))]
        for text, found in zip(streamed, RunIndex(strings, owners, length).first_owners(streamed, 99), strict=True):
            for at in range(len(text) - length + 1):
                assert found[at] == min([o for s, o in zip(strings, owners, strict=True) if text[at:at + length] in s], default=99)


def brute(rows):
    out = []
    for doc_id, text in rows:
        text = (text or "").encode()
        gone = [False] * len(text)
        earlier = [t.encode() for i, t in rows if t and i is not None and doc_id is not None and i < doc_id]
        for at in range(len(text) - 49):
            if any(text[at:at + 50] in t for t in earlier):
                gone[at:at + 50] = [True] * 50
        spans = sum(g and not b for g, b in zip(gone, [False, *gone], strict=False))
        out.append((doc_id, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return sorted(out, key=repr)


def test_against_brute_force(spark):
    rng = random.Random(10)

    def word():
        return "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))

    passages = [" ".join(word() for _ in range(rng.randint(8, 30))) for _ in range(6)]
    rows = [(i * 17 % 61, " ".join(rng.choice(passages)[rng.randint(0, 9):] if rng.random() < 0.4 else word() for _ in range(rng.randint(0, 25)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "x" * 49), (73, "x" * 400), (74, "y" + "x" * 120), (74, "y" + "x" * 120), (None, "x" * 90), (3, passages[0]), (80, rows[5][1]), (81, "ab" * 200), (82, "ab" * 99 + "c")]
    df = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, id string").repartition(4)
    found = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(df).collect()), key=repr)
    assert found == brute(rows)
    assert remove_repeats(df.where(F.lit(False))).count() == 0


def test_a_crowded_name_is_compared_by_window(spark):
    """A very common string in ever new surroundings: its runs don't all meet in one task, and no byte is missed."""
    rng = random.Random(11)

    def letters(count):
        return "".join(rng.choice("ab") for _ in range(count))

    ends = [letters(30) for _ in range(6)]
    rows = [(i, " ".join(rng.choice(ends)[rng.randint(0, 9):] + "a string that all texts have" + rng.choice(ends)[:rng.randint(9, 30)] + letters(3) for _ in range(3))) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for most_ids in (1, 5):
        spans = {r.id: r.spans for r in repeated_spans(df, most_ids=most_ids).collect()}
        removed = {i: len({at for span in spans.get(i) or () for at in range(span.start, span.end)}) for i, _ in rows}
        assert removed == {i: gone for i, _, gone, _, _ in brute(rows)}

    pairs = [(1, 5), (2, 5), (2, 6), *((3, i) for i in range(9)), (4, 1), (4, 2)]
    for size in (1, 2, 4, 20):
        batches = [pa.record_batch({"name": [n for n, _ in part], "id": [i for _, i in part]}) for part in (pairs[at:at + size] for at in range(0, len(pairs), size))]
        shared = {(r["name"], r["id"]) for out in _shared_names(iter(batches), 4) for r in out.to_pylist()}
        assert shared == {(2, 5), (2, 6), *((~3, i) for i in range(9)), (4, 1), (4, 2)}
    texts = [(letters(30) + "a string that all texts have" + letters(30)).encode() for _ in range(50)]
    found = [run for text in texts for run in named_runs(text, ~window_names(text))]
    assert len({name for _, name, _ in found}) == len({window for _, _, window in found}) == sum(len(t) - 49 for t in texts)
