"""Alignment of two tokenizers against plain encoding of whole texts and pair counts in dictionaries."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections import Counter

import pytest

from editstream.llm.tokenizer_alignment import align_tokenizers, alignment_report, load_tokenizers

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ids, tokens):
    end, out = 0, []
    for i in ids:
        out.append((end, end := end + int(tokens.sizes[i])))
    return out


def whole(text):
    """(A ids, B ids, groups, links) of a text encoded whole; empty without tokens."""
    both = load_tokenizers(*PATHS)
    if not text:
        return [], [], [], []
    a, b = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
    wanted = (" " + text).encode()
    if both.bytes_a.joined(a).tobytes() != wanted or both.bytes_b.joined(b).tobytes() != wanted:
        return [], [], [], []
    at_a, at_b = spans(a, both.bytes_a), spans(b, both.bytes_b)
    cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
    sides = [[[] for _ in cuts] for _ in range(2)]
    for side, ids, at in zip(sides, (a, b), (at_a, at_b), strict=True):
        for i, (_, e) in zip(ids, at, strict=True):
            side[bisect_left(cuts, e)].append(str(i))
    groups = [f"{','.join(x)}|{','.join(y)}" for x, y in zip(*sides, strict=True)]
    links, first = [], 0
    for i, (s, e) in zip(a, at_a, strict=True):
        while at_b[first][1] <= s:
            first += 1
        for j in range(first, len(b)):
            if at_b[j][0] >= e:
                break
            links.append((i, b[j]))
    return a, b, groups, links


def expected(texts):
    found = [whole(t) for t in texts]
    docs = Counter(pair for f in found for pair in set(f[3]))
    most = {}
    for (a, _), n in docs.items():
        most[a] = max(most.get(a, 0), n)
    rows = [(len(a), len(b), len(g), len(links), ";".join(g), sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links)) for a, b, g, links in found]
    return rows, docs, Counter(pair for f in found for pair in f[3])


ODD = [None, "", " ", "  ", "\n", "word", " word", "word ", "two  words\n\n  and\tmore \r\n end", "a▁b stays without tokens", "<|endoftext|> <s>x</s>", "naïve 東京都 🦉🦉",
       "x\x00y", "　wide space   line", "don't can't 'S", "again and again and again", "again and again and again", "0x1f 12345678", "tab\t\ttab \n\t x"]


def test_odd_texts_equal_whole_encoding(spark):
    texts = [*ODD, "z" * 5000, "to be or not to be " * 3000]
    docs = spark.createDataFrame([(i % 7, t, i, "kept") for i, t in enumerate(texts)], "found long, text string, row int, alignment string").repartition(3)
    rows, docs_with, times = expected(texts)
    aligned, pairs = align_tokenizers(docs, *PATHS, out="result")
    assert aligned.columns == ["found", "row", "alignment", "result"]
    for r in aligned.collect():
        assert tuple(r.result) == rows[r.row], texts[r.row]
        assert r.found == r.row % 7 and r.alignment == "kept"
    assert {(p.a, p.b): (p.n_docs, p.n_links) for p in pairs.collect()} == {p: (n, times[p]) for p, n in docs_with.items()}
    nothing, no_pairs = align_tokenizers(docs.limit(0), *PATHS)
    assert nothing.count() == no_pairs.count() == 0


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_report_equals_whole_encoding(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    rows, _, _ = expected([r.text for r in docs])
    wanted = {d.doc_id: (*r[:4], hashlib.sha256(r[4].encode()).hexdigest() if r[4] else "", *r[5:]) for d, r in zip(docs, rows, strict=True)}
    found = alignment_report(spark, tables)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == wanted
