"""Measurements against plain definitions, bits, policies and ablations."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from editstream.llm.quality_rules import MEASURES, POLICIES, RULES, ablations, ledger, mask, measure, passes


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measurements():
    rng = random.Random(6)
    texts = [None, "", " \n\t", "é x y  z", "a b c d a b c", "x x x x x"]
    texts += ["".join(rng.choice(["a", "b ", "c ", "\n", "#", "É", "\r", "\x1c"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    for text in texts:
        assert measure(text)[:5] == brute(text), repr(text)


def test_ledger_policies_and_ablations(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [good, good + " #" * 30, "short", None, "", "A B!! " * 200]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    rows = ledger(df)
    assert rows.columns == ["doc_id", *MEASURES, "failed"]
    bits = {r.doc_id: r.failed for r in rows.collect()}
    assert bits[0] == 0 and bits[1] & mask("symbols") and bits[2] == bits[3] == bits[4] == mask("too_short")
    assert bits[5] & mask("shouting") and bits[5] & mask("repeated_phrases")
    assert {r.doc_id for r in rows.where(passes("base")).collect()} == {0, 1}
    found = {r.rule: (r.failed, r.failed_alone) for r in ablations(rows, "base").collect()}
    assert found == {"too_short": (3, 3), "repeated_phrases": (1 + bool(bits[1] & 2), 1 + bool(bits[1] & 2))}
    assert set(POLICIES["v2"]) == set(RULES)
    assert ledger(df.where(F.lit(False))).count() == 0
