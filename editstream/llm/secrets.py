"""Secret scan: keywords first, patterns only where they occur, checksums last.

One Aho-Corasick automaton holds the keywords of every kind of secret, and all strings
of four hexadecimal digits for long digests and keys. A text is streamed through it
once; only at a hit is the kind's pattern tried, anchored there. Tokens that carry a
checksum count only if it is right, so look-alikes from documentation stay.

Null and empty texts have no secrets. Texts are scanned whole, whatever their length,
in time linear in it. Repeated rows are each scanned; extra columns are untouched, and a
column named like the result is replaced.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.llm.common import fresh_name

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def base62_checksum(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of those after the prefix."""
    body, given = token[token.index("_") + 1:-6], token[-6:]
    value = 0
    for letter in given:
        value = value * 62 + BASE62.index(letter)
    return value == zlib.crc32(body.encode())


def base58_checksum(key: str) -> bool:
    """Whether the last four bytes are the start of the double SHA-256 of the others."""
    value = 0
    for letter in key:
        value = value * 58 + BASE58.index(letter)
    data = value.to_bytes(-(-value.bit_length() // 8), "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


class Kind(NamedTuple):
    """A kind of secret: where to look for it, its pattern and the test of a match."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    holds: Callable[[re.Match], bool]


KINDS = (
    Kind(
        "assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        lambda m: len(m[2]) >= 8,
    ),
    Kind("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    Kind("hex", tuple(map("".join, product("0123456789abcdef", repeat=4))), re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile("gh[pousr]_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), lambda m: base62_checksum(m[0])),
    Kind("npm", ("npm_",), re.compile("npm_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), lambda m: base62_checksum(m[0])),
    Kind("wallet", ("xprv",), re.compile(f"xprv[{BASE58}]{{107}}(?![0-9A-Za-z])"), lambda m: base58_checksum(m[0])),
)


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for at, kind in enumerate(KINDS):
        for word in kind.keywords:
            found.add_word(word, (at, len(word) - 1))
    found.make_automaton()
    return found


def scan(text: bytes | None) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of every secret in code points, in that order.

    The matches of a kind don't overlap, and one that fails its test still hides what it
    covers, as in a search with the pattern alone.
    """
    if not text:
        return []
    letters, done, spans = text.decode(errors="replace"), [0] * len(KINDS), []
    for last, (kind, back) in _automaton().iter(text.lower().decode(errors="replace")):
        start = last - back
        if start >= done[kind] and (match := KINDS[kind].pattern.match(letters, start)):
            done[kind] = match.end()
            if KINDS[kind].holds(match):
                spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda s: (s[0], s[2]))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def _found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        found = [[{"kind": KINDS[k].name, "start": a, "end": b} for a, b, k in scan(t.as_py())] for t in batch.cast(pa.binary())]
        yield pa.array(found, pa.list_(_SPAN))


def find_secrets(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of ``text`` in ``out``: kind, start and end (exclusive) in code points."""
    secrets = F.arrow_udf(_found, "array<struct<kind: string, start: int, end: int>>").asNondeterministic()  # so that no filter makes it run twice
    return docs.withColumn(out, secrets(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; secrets that overlap give one mask."""
    spans = fresh_name(docs, "secrets")

    @F.arrow_udf("string")
    def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([_masked(t.as_py(), s.as_py(), mask) for t, s in zip(texts, found, strict=True)], pa.string())

    found = find_secrets(docs, text, spans)
    return found.withColumn(text, F.when(F.size(spans) == 0, F.col(text)).otherwise(masked(F.col(text), F.col(spans)))).drop(spans)


def _masked(text: str | None, spans: list[dict], mask: str) -> str | None:
    if not spans:
        return text
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at:span["start"]], mask]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def secrets_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many secrets of the plain kinds it holds, and the spans of all kinds."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))
