"""Held-out accuracy, shrinkage and odd rows of the quality classifier."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from editstream.llm.quality_classifier import Evidence, classify, features, fit_evidence, keep_wanted, site_rates, unwanted_labels


def test_held_out_accuracy(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = spark.read.parquet(f"{tables}/documents.parquet"), unwanted_labels(spark.read.parquet(f"{tables}/labels.parquet"))
    held = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(4)) == 0
    judged = classify(docs, fit_evidence(docs, labels.where(~held))).join(labels.where(held), "doc_id")
    counts = {(r.bad, r.gone): r["count"] for r in judged.groupBy("bad", (F.col("log_odds") > 0).alias("gone")).count().collect()}
    good, bad = [sum(counts.get((k, x), 0) for x in (False, True)) for k in (0, 1)]
    assert counts.get((0, True), 0) <= 0.02 * good and counts.get((1, True), 0) >= 0.9 * bad, counts


def test_sparse_sites_move_toward_their_host(spark):
    rows = [("a", "x", 0.9)] * 400 + [("b", "x", 0.05)] * 400 + [("c", "x", 0.1)] * 400 + [("a", "new", 0.0)] + [("new", "x", 1.0), (None, None, 0.1)]
    sites, rate = site_rates(spark.createDataFrame(rows, "host string, path string, p double"))
    found = {(r.host, r.path): r.rate for r in sites.collect()}
    assert 0.3 < rate < 0.4 and found["a", "x"] > 0.8 and found["b", "x"] < 0.1
    assert found["a", "new"] > found["b", "x"] and rate < found["new", "x"] < 1.0


def test_documents_are_judged_by_their_neighbours_only(spark):
    """Made-up texts, scored by their share of capitals alone."""
    model = Evidence({}, (0.0, 4.0, 0.0, 0.0, 0.0, 0.0), -1.0)
    texts = ["AA BB cc dd", "AA bb cc", "aa bb", "AA BB CC"]
    rows = [(i, texts[i % 4], f"h{i % 3}", f"p{i % 2}") for i in range(60)] + [(60, "AA bb cc dd", "alone", "p0"), (61, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = {r.doc_id: r.log_odds for r in classify(docs, model).collect()}
    assert found[60] == pytest.approx(model.log_odds(b"AA bb cc dd")) and found[61] == pytest.approx(model.log_odds(None))

    chance = {i: 1 / (1 + math.exp(-model.log_odds(t and t.encode()))) for i, t, _, _ in rows}
    scored = spark.createDataFrame([(h, p, chance[i]) for i, _, h, p in rows], "host string, path string, p double")
    sites, rate = site_rates(scored)
    strengths = sites.first()
    for i, text, host, path in rows:
        def others(of, prior, strength):
            held = [chance[j] for j, _, *site in rows if j != i and site[:len(of)] == of]
            return (sum(held) + strength * prior) / (len(held) + strength)

        own = others([host, path], others([host], rate, strengths.host_strength), strengths.strength)
        expected = model.log_odds(text and text.encode()) + math.log(own / (1 - own)) - math.log(rate / (1 - rate))
        assert found[i] == pytest.approx(expected)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, "x"), (1, "", "s", "en", "x"), (None, "w " * 50_000, "s", None, None)], "doc_id long, text string, source string, lang string, log_odds string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    kept = keep_wanted(docs, labels)
    assert kept.count() == 3 and kept.columns == docs.columns
    assert keep_wanted(docs.limit(0), labels.limit(0)).count() == 0
    assert features(None, {}) == features(b"", {}) == pytest.approx([0, 0, 0, 0, 1, 0])
    assert Evidence({}).log_odds(b"x") < 0


def test_words_of_rare_toxic_texts_are_learned(spark):
    """Made-up texts: one in 200 unwanted ones is toxic."""
    kind = F.when(F.col("id") < 24, "vile").when(F.col("id") < 4800, "junk").otherwise("fine")
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some text that is"), kind).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") >= 4800).cast("int").alias("quality"), (F.col("doc_id") < 24).cast("int").alias("toxic"))
    assert fit_evidence(docs, unwanted_labels(labels)).lexicon.keys() == {b"vile", b"junk"}
