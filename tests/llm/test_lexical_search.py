"""Ranked search against scores computed for every query and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from editstream.llm.lexical_search import search, search_report

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_score(docs, queries, k):
    """``(query id, rank, document id, score)`` of the ``k`` best documents."""
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    rows = []
    for name, text in queries:
        scores = []
        for i, counts in held:
            norm = 50 + 50 * sum(counts.values()) * n_docs // n_terms
            total = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * norm))
                        for t in set(terms(text)) if t in counts)
            if total > 0:
                scores.append((-total, i is not None, i or 0, i))
        rows += [(name, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def found(frame):
    assert frame.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.mark.parametrize("block_terms", [10, 50_000])
def test_search_equals_scoring_everything(spark, block_terms):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, weights=range(1, 61), k=rng.randint(0, 40)))) for i in range(300)]
    docs += [(300 + i, "w1 w2, W3! w59") for i in range(40)] + [(5, "w1 w2"), (None, "w1 w2"), (None, None), (400, None), (401, ""), (402, "?!"), (403, "w7 " * 50_000)]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(12)] + [(20, "W1 w2 w2"), (21, None), (22, "..."), (23, "unknown"), (20, "W1 w2 w2")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(4)
    rows = found(search(frame, spark.createDataFrame(queries, "item_id long, text string"), k=7, block_terms=block_terms))
    assert rows == every_score(docs, queries[:-1], 7)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a c")], "item_id long, text string")
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == 0


def test_report_equals_scoring_everything(spark, tiny_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{tiny_dir}/benchmark.parquet").collect()]
    assert found(search_report(spark, tiny_dir)) == every_score(docs, items, 50) != []
