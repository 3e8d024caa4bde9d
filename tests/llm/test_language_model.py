"""Lattice sums against all segmentations, counts against plain Python, held-out gain."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from editstream.llm.language_model import lattices, score_documents
from editstream.llm.subword import load_pieces, vocabulary_path


def test_lattice_sums_all_segmentations():
    pieces = load_pieces(vocabulary_path())
    prob = {pieces.text[i].decode(): math.exp(s) for i, s in zip(pieces.ids.tolist(), pieces.scores.tolist(), strict=True)}

    def total(text):
        ways = [1.0] + [0.0] * len(text)
        uses = [Counter()] + [Counter() for _ in text]
        for end in range(1, len(text) + 1):
            for start in range(end):
                p = prob.get(text[start:end], math.exp(pieces.floor) if end - start == 1 else 0.0) * ways[start]
                ways[end] += p
                for k, v in uses[start].items():
                    uses[end][k] += v * p / max(ways[start], 1e-300)
                if text[start:end] in prob:
                    uses[end][text[start:end]] += p
        return ways[-1], {k: v / ways[-1] for k, v in uses[-1].items() if v}

    words = ["thering", "a", "éonʘ", "theand", "ingingin"]
    for at, lattice in lattices(words, pieces, pieces.scores[:, None], np.array([pieces.floor])):
        for i, found in zip(at, lattice.forward[:, -1, 0], strict=True):
            assert math.exp(found) == pytest.approx(total(" " + words[i])[0])
        expected = Counter()
        for i in at:
            expected.update(total(" " + words[i])[1])
        uses = lattice.expected()[:, 0]
        assert {pieces.text[pieces.ids[k]].decode(): pytest.approx(uses[k]) for k in np.flatnonzero(uses)} == dict(expected)


def brute(rows):
    words = [(i, (t or "").encode().lower().split() + [None]) for i, t in rows]
    held = [zlib.crc32(str(i if i is not None else "").encode()) % 7 == 2 for i, _ in rows]
    counts = Counter(w for (_, ws), h in zip(words, held, strict=True) if not h for w in ws)
    n, v = sum(counts.values()), len(counts)
    return Counter((i, h, len(ws), sum(counts[w] > 0 for w in ws), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), 6)) for (i, ws), h in zip(words, held, strict=True))


@pytest.mark.parametrize(("head", "kind"), [(0, None), (5, "kind"), (1000, "kind")])
def test_base_scores_and_odd_rows(spark, head, kind):
    rows = [(i, f"the Word{i % 5} and x{i} the \x1c é{i % 3}") for i in range(40)] + [(1, None), (2, ""), (2, ""), (None, "the end"), (50, "z" * 3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    df = df.withColumn("kind", F.when(F.col("doc_id") % 4 > 0, F.col("doc_id") % 4))
    options = {"head": head, "kind": kind and F.col(kind), "most_kinds": 2}
    train = F.pmod(F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")), F.lit(7)) != 2
    found = score_documents(df, train, vocabulary_path(), **options).collect()
    assert Counter((r.doc_id, not r.train, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == brute(rows)
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)
    assert score_documents(df.limit(0), train, vocabulary_path(), **options).count() == 0


def test_learned_pieces_spell_held_out_texts_better(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    train = F.pmod(F.xxhash64("doc_id"), F.lit(7)) != 2
    before, after = [score_documents(docs, train, vocabulary_path(), rounds=r).where("not train").agg(F.sum("score"), F.sum("n_tokens")).first() for r in (0, 2)]
    assert after[0] > before[0] + 0.05 * before[1] and after[0] > -5 * after[1]


def test_kinds_of_text_beat_smoothed_counts_on_held_out_texts(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet")
    train = F.pmod(F.xxhash64("doc_id"), F.lit(7)) != 2
    scored = score_documents(docs, train, vocabulary_path(), kind=F.col("lang")).where("not train")
    base, score, better = scored.agg(F.sum("base_score"), F.sum("score"), F.avg((F.col("score") > F.col("base_score")).cast("int"))).first()
    assert score > base and better > 0.6


def test_kinds_share_one_probability(spark):
    """Texts of one known word have the probability that the counts give them, summed over both kinds."""
    rows = [(i, "a b c" if i % 2 else "x y", "l" if i % 2 else "r") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    one = spark.createDataFrame([(100 + i, w, None) for i, w in enumerate(["a", "b", "c", "x", "y"])], df.schema)
    scored = score_documents(df.union(one), F.col("doc_id") < 100, vocabulary_path(), kind=F.col("kind")).where("not train")
    singles = sum(10 ** r.score for r in scored.collect())
    # One word, then the end: by these counts about a fifth of all texts.
    assert 0.1 < singles < 0.3
