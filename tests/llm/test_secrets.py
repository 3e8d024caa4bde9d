"""The secret scan against plain searches with each pattern, and its checksums.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from editstream.llm.secrets import BASE58, BASE62, KINDS, find_secrets, redact_secrets, scan, secrets_report


def with_crc(prefix: str, body: str) -> str:
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return prefix + body + digits


def made_up_wallet() -> str:
    data = bytes.fromhex("0488ade4") + bytes(range(74))
    value, key = int.from_bytes(data + hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4], "big"), ""
    while value:
        value, digit = divmod(value, 58)
        key = BASE58[digit] + key
    return key


def by_search(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), m.end(), k) for k, kind in enumerate(KINDS) for m in re.finditer(kind.pattern, text) if kind.holds(m)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_scan_equals_a_search_with_each_pattern():
    rng = random.Random(3)
    parts = ["password", "PassWD", "secret", "token", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "AKIA", "akia", "XY09", "é", "\n", "ſecret",
             "İ", "deadbeef", "0123456789abcdef", "ABCDEF01", "abc", "Z", "_", "ghp_", "npm_", with_crc("ghp_", "A1b2C3d4E5" * 3), made_up_wallet()]
    hits = 0
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert scan(text.encode()) == by_search(text), text
        hits += len(by_search(text))
    assert hits > 1000


def test_checksums_tell_real_tokens_from_look_alikes():
    token, wallet = with_crc("npm_", "x" * 30), made_up_wallet()
    assert [KINDS[k].name for _, _, k in scan(f"{token} {wallet}".encode())] == ["npm", "wallet"]
    assert scan(f"{token[:-1]}! npm_{'x' * 36} {wallet[:-1]}{'2' if wallet[-1] != '2' else '3'}".encode()) == []


def test_odd_rows_and_redaction(spark):
    long_text = "word " * 200_000 + "password = hunter2hunter2"
    rows = [(1, None, 1), (2, "", 2), (3, "é token: abcdefgh12 end", 3), (3, "é token: abcdefgh12 end", 3), (4, long_text, 4), (None, "AKIA" + "Q" * 12, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    found = [[tuple(s) for s in r.found] for r in find_secrets(docs, out="found").collect()]
    assert found == [[], [], [("assign", 2, 19)], [("assign", 2, 19)], [("assign", 1_000_000, 1_000_025)], [("access", 0, 16)]]
    clean = redact_secrets(docs).collect()
    assert [r.text for r in clean] == [None, "", "é [secret] end", "é [secret] end", "word " * 200_000 + "[secret]", "[secret]"]
    assert [r.secrets for r in clean] == [1, 2, 3, 3, 4, 5]
    assert find_secrets(docs.limit(0)).count() == 0


def test_report_lists_every_document(spark, sf001_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001_dir}/documents.parquet").collect()}
    rows = secrets_report(spark, sf001_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = by_search(texts[row.doc_id])
        names = [f"{KINDS[k].name}:{a}:{b}" for a, b, k in spans]
        base = [n for n, (_, _, k) in zip(names, spans, strict=True) if k < 3]
        assert row.spans == ",".join(names) and row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == i for _, _, k in spans) for i in range(3))
    assert any(row.spans for row in rows)
