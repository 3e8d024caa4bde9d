"""Batched Viterbi against another library's search, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from editstream.llm.subword import decode, encode_documents, load_pieces, segment, vocabulary_path


def texts():
    rng = random.Random(7)
    alphabet = ["the ", "ing", " ", "  ", "\n", "é", "中", "▁", "😀", "﷐", "a", "Qx", "\t", " ", "\x00", "ʘ"]
    return ["", " ", "Hello  world\nagain", "x" * 5000] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)]


def test_scores_equal_an_independent_viterbi():
    pieces = load_pieces(vocabulary_path())
    vocabulary = [(pieces.text[i].decode().replace(" ", "▁"), s) for i, s in zip(pieces.ids.tolist(), pieces.scores.tolist(), strict=True)]
    other = Tokenizer(models.Unigram(vocabulary, 0, False))
    score = dict(vocabulary)
    rng = random.Random(8)
    words = [" " * rng.randint(0, 1) + "".join(rng.choice(["th", "er", "on", "ing", "a", "z", "X", "é"]) for _ in range(rng.randint(1, 7))) for _ in range(500)]
    for word, ids in zip(words, segment(words, pieces), strict=True):
        expected = sum(score[t] for t in other.encode(word.replace(" ", "▁")).tokens)
        assert abs(sum(score[pieces.text[i].decode().replace(" ", "▁")] for i in np.frombuffer(ids, np.int32)) - expected) < 1e-6


def test_round_trip(spark):
    rows = [(i, t, 0) for i, t in enumerate(texts())] + [(None, None, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int").repartition(3)
    encoded = encode_documents(df, vocabulary_path()).withColumn("back", decode(F.col("piece_ids"), vocabulary_path()))
    found = encoded.collect()
    assert len(found) == len(rows) and all(r.back == r.text for r in found)
    assert [r.piece_ids for r in found if r.text in (None, "")].count(None) == 1
    assert encode_documents(df.limit(0), vocabulary_path()).count() == 0
