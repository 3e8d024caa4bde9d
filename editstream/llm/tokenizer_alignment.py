"""How the tokens of two tokenizers overlap across a corpus.

Both tokenizers cut a text into tokens over the same bytes. Where a token of one overlaps
one of the other, the two are linked; offsets at which both end a token cut the text into
groups. A pair of token ids is worth more the more documents hold it linked.

Documents are dealt into chunks of up to 4,096. For every pair of ids a chunk has a
bitmap of its documents, of which only the bytes that aren't zero are stored, and further
bit planes say how often a document has the link. Bits are merged with OR and counted,
the chunks' counts are added up over the corpus, and the bitmaps then carry them back to
the documents. A pair has one row a chunk, so even a pair that every document holds
shuffles little.

Tokens never reach over a space or line feed that follows another character, so texts
are cut there, and each distinct piece of text is tokenized once. Null and empty texts,
and texts that one of the tokenizers doesn't give back byte for byte, have no tokens and
zeros. A very long text is a chunk of its own. Repeated documents count each; extra
columns are kept, also those with the names of the results.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from editstream.llm.common import fresh_name, written

PIECES = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
CHUNK_DOCS, CHUNK_LINKS, CACHED_PIECES = 4096, 2_000_000, 300_000
ID_BITS = 25  # a pair of ids and a document of the chunk share 62 bits
_BYTE = np.dtype([("at", "<u2"), ("bits", "u1")])
_FOUND = "row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
_PAIR = "chunk bigint, a int, b int, bitmaps binary, n_docs bigint, n_links bigint"


class TokenBytes:
    """The bytes of every token of a vocabulary, end to end."""

    def __init__(self, texts: list[bytes]):
        self.sizes = np.array(list(map(len, texts)))
        self.starts, self.all = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(texts), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of tokens in a row."""
        sizes = self.sizes[ids]
        return self.all[np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class TokenizerPair:
    """A byte-level tokenizer (A) and a SentencePiece model (B) with the bytes of their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        texts = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            texts[i] = bytes(map(letters.__getitem__, token)) if set(token) <= letters.keys() else b""
        self.bytes_a = TokenBytes(texts)
        pieces = [(self.b.is_byte(i), self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = TokenBytes([bytes([int(piece[3:5], 16)]) if byte else piece.replace("▁", " ").encode() for byte, piece in pieces])
        self.space = self.b.piece_to_id("▁")
        #: An id with each of the marks that can follow it in a group's text.
        self.names = [f"{i}{mark}" for i in range(max(len(self.bytes_a.sizes), len(self.bytes_b.sizes))) for mark in ",|;"]

    def encode(self, pieces: list[str]) -> Iterator[bytes]:
        """A's ids, then B's inverted, packed, of pieces of text that start with a space or line feed."""
        ids_a = self.a.encode_batch_fast(pieces, add_special_tokens=False)
        # B adds a space in front by itself.
        ids_b = self.b.encode([p[1:] if p[0] == " " else p for p in pieces], num_threads=1)
        for piece, a, b in zip(pieces, ids_a, ids_b, strict=True):
            yield array("i", a.ids + [~i for i in (b[1:] if piece[0] != " " else b or [self.space])]).tobytes()

    def exact(self, text: str, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether the bytes of both tokenizers' tokens are a space and the text."""
        wanted = np.frombuffer(f" {text}".encode(), np.uint8)
        return all(np.array_equal(tokens.joined(ids), wanted) for tokens, ids in ((self.bytes_a, a), (self.bytes_b, b)))


class Aligned(NamedTuple):
    """What links the tokens of many texts: per link both ids and the text, per text its number of groups and their text."""

    links: np.ndarray
    owners: np.ndarray
    n_groups: list[int]
    groups: list[str]


def align(ids_a: list[np.ndarray], ids_b: list[np.ndarray], both: TokenizerPair) -> Aligned:
    """Align the tokens of texts; A's and B's tokens of each text cover the same bytes, so all are laid end to end."""
    a, b = np.concatenate(ids_a), np.concatenate(ids_b)
    counts_a, counts_b = (np.array(list(map(len, ids))) for ids in (ids_a, ids_b))
    ends_a, ends_b = np.cumsum(both.bytes_a.sizes[a]), np.cumsum(both.bytes_b.sizes[b])
    # Per token of A, the first and the last token of B that overlap it.
    first, last = np.searchsorted(ends_b, ends_a - both.bytes_a.sizes[a], "right"), np.searchsorted(ends_b, ends_a, "left")
    times = last - first + 1
    linked = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    owners = np.repeat(np.arange(len(ids_a)), counts_a)
    closes_a, closes_b = ends_b[last] == ends_a, np.zeros(len(b), bool)
    closes_b[last[closes_a]] = True
    # A group's text has its tokens of A, then those of B.
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    after_a, before_b = np.flatnonzero(closes_a) + 1, np.append(0, np.flatnonzero(closes_b) + 1)
    marked = np.empty(len(a) + len(b), np.int64)
    marked[np.arange(len(a)) + before_b[group_a]] = 3 * a + closes_a
    marked[np.arange(len(b)) + after_a[group_b]] = 3 * b + 2 * closes_b
    names, ends = both.names, np.cumsum(counts_a + counts_b).tolist()
    texts = ["".join(map(names.__getitem__, marked[s:e].tolist()))[:-1] for s, e in zip([0, *ends], ends, strict=False)]
    return Aligned(a[np.repeat(np.arange(len(a)), times)].astype(np.int64) << ID_BITS | b[linked], np.repeat(owners, times),
                   np.bincount(owners[closes_a], minlength=len(ids_a)).tolist(), texts)


@cache
def load_tokenizers(path_a: str, path_b: str) -> TokenizerPair:
    """The two tokenizers, read once per process."""
    return TokenizerPair(path_a, path_b)


def pair_bitmaps(links: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per pair of linked ids: the pair, where its bytes end, documents and links counted; and the bytes of all bitmaps.

    Plane 0 marks the documents; plane k + 1 holds bit k of a document's number of links less one.
    """
    found, times = np.unique(links * CHUNK_DOCS + docs, return_counts=True)
    doc, more = found % CHUNK_DOCS, times - 1
    pairs, pair = np.unique(found // CHUNK_DOCS, return_inverse=True)
    planes = [np.arange(len(found)), *(np.flatnonzero(more >> k & 1) for k in range(int(more.max()).bit_length()))]
    key = np.concatenate([(pair[at] << 7 | plane) << 9 | doc[at] >> 3 for plane, at in enumerate(planes)])
    bits = np.concatenate([np.uint8(1) << (doc[at] & 7).astype(np.uint8) for at in planes])
    order = np.argsort(key, kind="stable")
    key, starts = np.unique(key[order], return_index=True)
    merged = np.empty(len(key), _BYTE)
    merged["at"], merged["bits"] = key & 0xFFFF, np.bitwise_or.reduceat(bits[order], starts)
    ones, plane, owner = np.bitwise_count(merged["bits"]).astype(np.int64), key >> 9 & 127, key >> 16
    n_docs, n_links = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    np.add.at(n_docs, owner[plane == 0], ones[plane == 0])
    np.add.at(n_links, owner, ones << np.maximum(plane - 1, 0))
    return pairs, np.searchsorted(owner, np.arange(len(pairs)), "right"), n_docs, n_links, merged


def unpacked(bitmaps: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The set bits of many pairs' bitmaps: the pair's place in the list, the document, and how many links the bit stands for."""
    data = np.frombuffer(b"".join(bitmaps), _BYTE)
    owner = np.repeat(np.arange(len(bitmaps)), [len(b) // _BYTE.itemsize for b in bitmaps])
    byte, bit = np.nonzero(np.unpackbits(data["bits"][:, None], axis=1, bitorder="little"))
    at = data["at"][byte].astype(np.int64)
    return owner[byte], (at & 511) << 3 | bit, np.int64(1) << np.maximum((at >> 9) - 1, 0)


class Chunks:
    """Turns batches of documents into rows of documents and, chunk by chunk, rows of pairs.

    ``shape`` is the schema of the rows: the documents' columns without the text, then
    what was found in a document, then a pair.
    """

    def __init__(self, tokenizers: TokenizerPair, text: str, shape: pa.Schema, digest: bool):
        self.tokenizers, self.text, self.shape, self.digest = tokenizers, text, shape, digest
        self.known: dict[str, bytes] = {}
        self.chunk = TaskContext.get().partitionId() << 31
        self.size, self.links, self.docs = 0, [], []

    def _encoded(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        cut = [PIECES.findall(" " + t) for t in texts]
        wanted = set().union(*cut)
        new = list(wanted - self.known.keys())
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known, new = {}, list(wanted)
        self.known.update(zip(new, self.tokenizers.encode(new), strict=True))
        packed = (np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in cut)
        return [(ids[ids >= 0], ~ids[ids < 0]) for ids in packed]

    def _documents(self, texts: list[str | None]) -> list[dict]:
        """What was found in each text; their links are kept for the chunk."""
        row = self.chunk * CHUNK_DOCS + self.size
        rows = [{"row": row + i, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": ""} for i in range(len(texts))]
        some = [i for i, t in enumerate(texts) if t]
        encoded = zip(some, self._encoded([texts[i] for i in some]), strict=True)
        whole = [(i, a, b) for i, (a, b) in encoded if self.tokenizers.exact(texts[i], a, b)]
        if whole:
            places, ids_a, ids_b = zip(*whole, strict=True)
            aligned = align(ids_a, ids_b, self.tokenizers)
            self.links.append(aligned.links)
            self.docs.append(self.size + np.array(places)[aligned.owners])
            n_links = np.bincount(aligned.owners, minlength=len(places)).tolist()
            for i, a, b, n, links, groups in zip(places, ids_a, ids_b, aligned.n_groups, n_links, aligned.groups, strict=True):
                text = hashlib.sha256(groups.encode()).hexdigest() if self.digest else groups
                rows[i] |= {"n_a": len(a), "n_b": len(b), "n_groups": n, "n_links": links, "groups": text}
        self.size += len(texts)
        return rows

    def _batch(self, columns: list[pa.Array], size: int) -> pa.RecordBatch:
        nothing = [pa.nulls(size, f.type) for f in self.shape]
        return pa.RecordBatch.from_arrays([n if c is None else c for c, n in zip(columns, nothing, strict=True)], schema=self.shape)

    def finish(self) -> Iterator[pa.RecordBatch]:
        """The pairs of the documents since the last chunk, which ends here."""
        if self.links:
            pairs, ends, n_docs, n_links, merged = pair_bitmaps(np.concatenate(self.links), np.concatenate(self.docs))
            offsets = np.append(0, ends * _BYTE.itemsize).astype(np.int32)
            bitmaps = pa.Array.from_buffers(pa.binary(), len(pairs), [None, pa.py_buffer(offsets), pa.py_buffer(merged)])
            columns = [np.full(len(pairs), self.chunk), (pairs >> ID_BITS).astype(np.int32), (pairs & (1 << ID_BITS) - 1).astype(np.int32), bitmaps, n_docs, n_links]
            pair = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(self.shape.types[-1]))
            for at in range(0, len(pair), 10_000):
                part = pair[at:at + 10_000]
                yield self._batch([None] * (len(self.shape) - 1) + [part], len(part))
        self.chunk += 1
        self.size, self.links, self.docs = 0, [], []

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                docs = batch.slice(at, 64)
                found = self._documents(docs[self.text].to_pylist())
                kept = [docs[name] for name in self.shape.names[:-2]]
                yield self._batch([*kept, pa.array(found, self.shape.types[-2]), None], len(found))
                if self.size + 64 > CHUNK_DOCS or sum(map(len, self.links)) > CHUNK_LINKS:
                    yield from self.finish()
        yield from self.finish()


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, text: str = "text", out: str = "alignment", digest: bool = False) -> tuple[DataFrame, DataFrame]:
    """How tokenizers A and B cut ``text``: per document, and per pair of linked ids.

    The documents lose ``text`` and gain the struct ``out``: numbers of tokens, groups and
    links; ``groups`` as ``a1,a2|b1;a3|b2`` (with ``digest`` its SHA-256, to store less);
    ``n_best``, the links that are the best of their A id; and ``count_sum``, over all
    links the number of documents that hold the pair. The pairs are ``a, b, n_docs, n_links, best``.
    """
    kept = [f for f in docs.schema if f.name != text]
    found, pair = fresh_name(docs, "found"), fresh_name(docs, "pair")
    columns = [(f.name, f.dataType) for f in kept] + [(found, T.StructType.fromDDL(_FOUND)), (pair, T.StructType.fromDDL(_PAIR))]
    schema = T.StructType([T.StructField(name, kind) for name, kind in columns])
    shape = to_arrow_schema(schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return Chunks(load_tokenizers(path_a, path_b), text, shape, digest).rows(batches)

    rows = written(docs.mapInArrow(align, schema), "tokenizer-alignment")
    in_chunks = rows.where(F.col(pair).isNotNull()).select(f"{pair}.*")
    pairs = in_chunks.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links"))
    pairs = written(pairs.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a"))), "tokenizer-pairs")

    def scores(chunk: pa.Table) -> pa.Table:
        owner, doc, links = unpacked(chunk["bitmaps"].to_pylist())
        count, best = (chunk[c].to_numpy() for c in ("n_docs", "best"))
        n_best, count_sum = np.zeros(CHUNK_DOCS, np.int64), np.zeros(CHUNK_DOCS, np.int64)
        np.add.at(n_best, doc, links * best[owner])
        np.add.at(count_sum, doc, links * count[owner])
        at = np.flatnonzero(count_sum)
        return pa.table({"row": chunk["chunk"][0].as_py() * CHUNK_DOCS + at, "n_best": n_best[at], "count_sum": count_sum[at]})

    counted = in_chunks.select("chunk", "a", "b", "bitmaps").join(pairs.drop("n_links"), ["a", "b"])
    scored = counted.select("chunk", "bitmaps", "n_docs", "best").groupBy("chunk").applyInArrow(scores, "row bigint, n_best bigint, count_sum bigint")
    documents = rows.where(F.col(found).isNotNull()).drop(pair)
    score = fresh_name(documents, "score")
    joined = documents.join(scored.select(F.struct("*").alias(score)), F.col(found)["row"] == F.col(score)["row"], "left")
    results = [F.col(found)[c].alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "groups")]
    results += [F.coalesce(F.col(score)[c], F.lit(0).cast("bigint")).alias(c) for c in ("n_best", "count_sum")]
    return joined.select(*[F.col(f.name) for f in kept if f.name != out], F.struct(*results).alias(out)), pairs


def alignment_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how a byte-level and a SentencePiece tokenizer cut it, and how usual their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    aligned, _ = align_tokenizers(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", digest=True)
    return aligned.select("doc_id", "alignment.*").withColumnRenamed("groups", "groups_sha256")
