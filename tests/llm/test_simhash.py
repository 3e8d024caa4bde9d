"""Fingerprints, anchors and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from editstream.llm.simhash import GOLAY, HAMMING, anchors, error_patterns, fingerprint, fingerprint_links, keep_one, near_duplicates


def brute_print(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(rows):
    first = {i: i for i in range(len(rows))}
    for _ in rows:
        for i in first:
            for j in first:
                if (rows[i][1] ^ rows[j][1]).bit_count() <= 3:
                    first[i] = first[j] = min(first[i], first[j])
    return [min(rows[j][0] for j in first if first[j] == first[i]) for i in first]


def test_fingerprint():
    for text in (None, "", " \n", "One", "one TWO", "a b c", "a b c a b c a b c", "Été çA va \x1f x " * 9):
        assert fingerprint(text.encode() if text else None) == brute_print(text)


def test_close_fingerprints_share_an_anchor():
    rng = random.Random(1)
    tables = (error_patterns(GOLAY), error_patterns(HAMMING))
    left = [rng.getrandbits(64) for _ in range(3000)]
    right = [x ^ sum(1 << b for b in rng.sample(range(64), 3)) for x in left]
    a, b = (anchors(np.array(x, np.uint64), tables) for x in (left, right))
    assert all(len(np.intersect1d(x, y)) for x, y in zip(a, b, strict=True))
    assert sum(map(len, a)) < 25 * len(a)


def test_links_of_a_crowded_anchor(spark):
    rng = random.Random(2)
    prints = {sum(1 << b for b in rng.sample(range(40), rng.randint(0, 6))) for _ in range(150)}
    links = [fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), chunk=c).collect() for c in (7, 5000)]

    def groups(pairs):
        label = {p: p for p in prints}
        for _ in range(12):
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    assert groups(links[0]) == groups(links[1]) == groups(close)


def test_components_and_keepers(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(120)) for _ in range(12)]
    texts = [*base, *[t + " end" for t in base], *base[:3], None, "", "  ", "tiny", "tiny"]
    rows = [(i * 7 % 41, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, print string").repartition(3)
    expected = brute_components([(i, brute_print(t)) for i, t in rows])
    got = {r.doc_id: r.first for r in near_duplicates(docs).collect()}
    assert got == {i: e for (i, _), e in zip(rows, expected, strict=True)}
    assert sorted(r.doc_id for r in keep_one(docs.union(docs)).collect()) == sorted(set(expected))
    assert keep_one(docs.where(F.lit(False))).count() == 0
    assert keep_one(spark.createDataFrame([(None, "x y"), (None, "x y"), (None, None)], "doc_id long, text string")).count() == 2
