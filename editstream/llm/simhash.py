"""SimHash near-duplicates found through the codewords of a covering code.

A fingerprint holds 64 majority bits over the hashes of a text's word shingles.
Two texts are linked when their fingerprints differ in at most three bits, and
documents reachable over links form one component.

Links are found per anchor. Each 32-bit half is read as 23 + 7 + 2 bits, and its
anchors are the words of the perfect Golay code (radius 3), the perfect Hamming
code (radius 1) and all words, joined. Of two fingerprints within three bits, one
half differs in one bit at most. Every fingerprint goes to the nearest anchor of
each half and to the anchors that one changed bit can make nearest: those within
the covering radius plus one in one of the three parts. So linked fingerprints
always meet at an anchor, at about twenty copies each.

Equal fingerprints are compared once, an anchor with very many fingerprints is cut
into chunks that meet pair by pair in separate groups, and an anchor's links leave
it as one star per cluster instead of as all pairs.

A text with fewer words than a shingle is one shingle; null, empty and blank texts
have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.llm.common import fresh_name, spaced_words, text_key, written
from editstream.operators.components import bipartite_components

#: Cyclic perfect codes as (bits, generator polynomial, covering radius): Golay and Hamming.
GOLAY, HAMMING = (23, 0b110001110101, 3), (7, 0b1011, 1)


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """Bit i is set when it is set in over half of the shingles' XXH64 hashes."""
    words = spaced_words(text)
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = ends[min(shingle, len(words)) - 1:] - 1
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, last.tolist(), strict=False)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def remainder(words: np.ndarray, bits: int, generator: int) -> np.ndarray:
    """Remainder of each word as a polynomial over GF(2); zero for codewords."""
    words, degree = words.copy(), generator.bit_length() - 1
    for at in range(bits - 1, degree - 1, -1):
        words ^= ((words >> at) & 1) * (generator << (at - degree))
    return words


def error_patterns(code: tuple[int, int, int]) -> np.ndarray:
    """By remainder: the changes of at most radius + 1 bits that lead to a codeword.

    The first is the change to the nearest anchor; rows are filled up with it.
    """
    bits, generator, radius = code
    changes = np.array([sum(1 << b for b in c) for n in range(radius + 2) for c in combinations(range(bits), n)])
    cosets: list[list[int]] = [[] for _ in range(1 << (generator.bit_length() - 1))]
    for change, rest in zip(changes.tolist(), remainder(changes, bits, generator).tolist(), strict=True):
        cosets[rest].append(change)
    return np.array([c + c[:1] * (max(map(len, cosets)) - len(c)) for c in cosets])


def anchors(prints: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """The anchors of each fingerprint, without repeats, marked by half."""
    columns = []
    for half in (0, 1):
        word = (prints >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
        parts = [word & 0x7FFFFF, (word >> 23) & 0x7F, word >> 30]
        choices = [part[:, None] ^ table[remainder(part, *code[:2])] for part, table, code in zip(parts[:2], tables, (GOLAY, HAMMING), strict=True)]
        choices.append(parts[2][:, None] ^ np.array([0, 1, 2]))
        nearest = [c[:, 0] for c in choices]
        for which, choice in enumerate(choices):
            for column in choice.T:
                golay, hamming, rest = [*nearest[:which], column, *nearest[which + 1:]]
                columns.append(golay | hamming << 23 | rest << 30 | half << 32)
    return [np.unique(row) for row in np.stack(columns, axis=1)]


def stars(anchor: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within equal, adjacent ``anchor`` values, as (least member, member) pairs."""
    label = np.arange(len(prints))
    at, lag = label, 1
    while len(at := at[at + lag < len(prints)]) and len(at := at[anchor[at] == anchor[at + lag]]):
        a = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= distance]
        b = a + lag
        while len(a):  # hook the larger root to the smaller one until all links lie within a tree
            while (label != label[label]).any():
                label = label[label]
            a, b = label[a], label[b]
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            np.minimum.at(label, b, a)
        lag += 1
    while (label != label[label]).any():
        label = label[label]
    linked = np.flatnonzero(np.bincount(label, minlength=len(label))[label] > 1)
    return prints[label[linked]], prints[linked]


def fingerprint_links(prints: DataFrame, distance: int = 3, chunk: int = 4096) -> DataFrame:
    """Links between the distinct values of long column ``print``, as ``hub, print`` rows."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves meet at an anchor only up to a distance of 3")
    tables = (error_patterns(GOLAY), error_patterns(HAMMING))

    @F.arrow_udf("array<bigint>")
    def to_anchors(values: pa.Array) -> pa.Array:
        return pa.array(anchors(values.to_numpy(zero_copy_only=False).view(np.uint64), tables), pa.list_(pa.int64()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = np.stack([batch[c].to_numpy() for c in ("anchor", "low", "high", "print")])
                rest = rows if rest is None else np.concatenate((rest, rows), axis=1)
            if rest is None:
                continue
            new = np.concatenate(([True], (np.diff(rest[:3]) != 0).any(axis=0)))
            group = np.cumsum(new)
            # The last group may go on in the next batch.
            ready = rest.shape[1] if batch is None else int(np.flatnonzero(new)[-1])
            hub, member = stars(group[:ready], rest[3, :ready].copy().view(np.uint64), distance)
            rest = rest[:, ready:]
            yield pa.RecordBatch.from_arrays([pa.array(hub.view(np.int64)), pa.array(member.view(np.int64))], ["hub", "print"])

    near = prints.select("print").distinct().select("print", F.explode(to_anchors("print")).alias("anchor"))
    crowded = written(near.groupBy("anchor").count().where(F.col("count") > chunk), "simhash-crowded")
    chunks = F.ceil(F.coalesce("count", F.lit(1)) / chunk)
    own = F.pmod(F.xxhash64("print"), chunks)
    dealt = near.join(crowded, "anchor", "left").select("anchor", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
    dealt = dealt.select("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    keys = ["anchor", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "hub bigint, print bigint").distinct()


def print_components(prints: DataFrame, order: str, distance: int = 3) -> DataFrame:
    """Per distinct ``print``: the least ``order`` value of its component, as ``first``."""
    own = prints.groupBy("print").agg(F.min(order).alias("own"))
    groups = bipartite_components(fingerprint_links(prints, distance), node="print", via="hub")
    grouped = own.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("own").alias("first"))
    return grouped.join(least, "component").select("print", "first")


def _fingerprints(shingle: int):
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts.cast(pa.binary())], np.uint64).view(np.int64))

    return prints.asNondeterministic()  # so that no filter makes it run twice


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id, print, first``, the least id of its component.

    ``first`` is null only where no document of the component has an id.
    """
    prints = written(docs.select(F.col(doc_id).alias("doc_id"), _fingerprints(shingle)(F.col(text)).alias("print")), "simhash-prints")
    return prints.join(print_components(prints, "doc_id", distance), "print")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each component: the first by id, then by text hash."""
    key = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), text_key(F.col(text)).alias("text_key"))
    prints = written(docs.select(key.alias("key"), _fingerprints(shingle)(F.col(text)).alias("print")), "simhash-prints")
    first = written(print_components(prints, "key", distance).select("first.*").distinct(), "simhash-kept")
    row_key = fresh_name(docs, "text_key")
    kept = docs.withColumn(row_key, text_key(F.col(text))).alias("docs").join(
        first.alias("first"), F.col(f"docs.{row_key}").eqNullSafe(F.col("first.text_key")) & F.col(f"docs.`{doc_id}`").eqNullSafe(F.col("first.id")), "left_semi")
    return kept.dropDuplicates([doc_id, row_key]).drop(row_key)


def simhash_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the first document of its component."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))
