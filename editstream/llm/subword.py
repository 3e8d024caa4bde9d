"""SentencePiece encoding and decoding with a batched Viterbi search.

A text is cut into chunks: a word with the space before it, or one other white
space character. Each distinct chunk is segmented once, and chunks of equal length
advance together: at every end position the hashes of all substrings that end
there are looked up among the sorted piece hashes, and the best score and its
start are kept for all chunks at once.

Spaces are written as the mark U+2581. Characters without a piece, and the mark
itself, become byte pieces, so decoding gives back every text exactly. No prefix is
added and nothing is normalised. A null text has null pieces, an empty one none.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK, NO_CHARACTER = 0x2581, 0x110000
CHUNKS = re.compile(r" ?[^ \t\n\v\f\r]+|[ \t\n\v\f\r]")
_BASE, _LOW = np.uint64(0x9E3779B97F4A7C15), np.uint64((1 << 20) - 1)


class Pieces:
    """A vocabulary's pieces, sorted by hash, with their log scores.

    The scores of a vocabulary made by merging are ranks, not log probabilities;
    with ``ranks`` they are read by Zipf's law: the n-th piece has a share near 1/n.
    """

    def __init__(self, path: str, ranks: bool = True):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        texts = {i: model.id_to_piece(i) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        scores = {i: model.get_score(i) for i in texts}
        # Pieces that merging never made, such as a lone space, have a score far below all others.
        least = min(s for s in scores.values() if s > -1e8)
        scores = {i: max(s, least) for i, s in scores.items()}
        if ranks:
            scores = {i: -np.log(2.0 - s) for i, s in scores.items()}
            total = np.log(sum(np.exp(s) for s in scores.values()))
            scores = {i: s - total for i, s in scores.items()}
        self.longest = max(map(len, texts.values()))
        hashes = np.empty(len(texts), np.uint64)
        order = list(texts)
        for at, codes in by_length([texts[i] for i in order], spaces=False):
            hashes[at] = prefix_hashes(codes)[:, -1]
        sort = np.argsort(hashes)
        self.keys, self.ids = hashes[sort], np.array(order)[sort]
        assert (self.keys[1:] != self.keys[:-1]).all(), "two pieces have one hash"
        self.scores = np.array([scores[i] for i in order])[sort]
        #: By the hash's low bits: whether any piece has them. Most substrings need no search.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys & _LOW] = True
        self.floor = float(self.scores.min()) - 10.0
        self.text = {i: t.replace(chr(MARK), " ").encode() for i, t in texts.items()} | {i: bytes([b]) for b, i in self.bytes.items()}

    def ending_at(self, hashes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Of all substrings that end at ``end``: their place in ``keys``, whether they are pieces, and the first start."""
        first = max(0, end - self.longest)
        wanted = hashes[:, end:end + 1] - hashes[:, first:end] * _powers(self.longest)[end - first - 1::-1][: end - first]
        known = self.maybe[wanted & _LOW]
        hits = wanted[known]
        found = np.minimum(np.searchsorted(self.keys, hits), len(self.keys) - 1)
        at = np.zeros(wanted.shape, np.int64)
        at[known] = found
        known[known] = self.keys[found] == hits
        return at, known, first


@cache
def _powers(longest: int) -> np.ndarray:
    return np.cumprod(np.full(longest, _BASE, np.uint64))


@cache
def load_pieces(path: str) -> Pieces:
    """The vocabulary at ``path``, read once per process."""
    return Pieces(path)


def by_length(words: list[str], spaces: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as their places and a matrix of code points."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        codes = np.frombuffer("".join([words[i] for i in at]).encode("utf-32-le"), "<u4").reshape(len(at), length).astype(np.int64)
        if spaces:
            codes[codes == MARK] = NO_CHARACTER
            codes[codes == 32] = MARK
        yield at, codes


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix, the empty one first."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for at in range(codes.shape[1]):
        out[:, at + 1] = out[:, at] * _BASE + codes[:, at].astype(np.uint64) + np.uint64(1)
    return out


def segment(words: list[str], pieces: Pieces) -> list[bytes]:
    """The ids of every word's best pieces, packed; of equal scores, the longest last piece wins."""
    out = [b""] * len(words)
    for at, codes in by_length(words):
        count, length = codes.shape
        hashes, rows = prefix_hashes(codes), np.arange(count)
        best, start, piece = np.zeros((count, length + 1)), np.zeros((count, length + 1), np.int64), np.zeros((count, length + 1), np.int64)
        for end in range(1, length + 1):
            key, known, first = pieces.ending_at(hashes, end)
            score = np.where(known, pieces.scores[key], -np.inf)
            score[:, -1] = np.where(known[:, -1], score[:, -1], pieces.floor)
            score += best[:, first:end]
            pick = score.argmax(axis=1)
            best[:, end], start[:, end] = score[rows, pick], first + pick
            # A character without a piece is kept as a negative number.
            piece[:, end] = np.where(known[rows, pick], pieces.ids[key[rows, pick]], -1 - codes[:, end - 1])
        place = np.full(count, length)
        found = np.zeros((length, count), np.int64)
        for step in range(length - 1, -1, -1):
            found[step] = np.where(place > 0, piece[rows, place], pieces.ids[0])
            place = start[rows, place]
            if not place.any():
                break
        # Found pieces fill a row's end; its number of pieces says where they start.
        starts = length - _path_lengths(start)
        packed = np.ascontiguousarray(found.T, np.int32)
        raw, odd = packed.tobytes(), packed.min(axis=1) < 0
        for row, (i, first) in enumerate(zip(at.tolist(), starts.tolist(), strict=True)):
            out[i] = raw[4 * (row * length + first):4 * (row + 1) * length]
        for row in np.flatnonzero(odd):
            ids = packed[row, starts[row]:].tolist()
            out[at[row]] = np.array(list(chain.from_iterable([p] if p >= 0 else _bytes(-1 - p, pieces) for p in ids)), np.int32).tobytes()
    return out


def _path_lengths(start: np.ndarray) -> np.ndarray:
    """Number of steps from each row's end back to its beginning."""
    steps = np.zeros_like(start)
    for end in range(1, start.shape[1]):
        steps[:, end] = steps[np.arange(len(start)), start[:, end]] + 1
    return steps[:, -1]


def _bytes(code: int, pieces: Pieces) -> list[int]:
    return [pieces.bytes[b] for b in chr(MARK if code == NO_CHARACTER else code).encode()]


def encode(text: Column, vocabulary: str, cached: int = 150_000) -> Column:
    """Array of piece ids. Each task keeps the pieces of up to ``cached`` chunks."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, known = load_pieces(vocabulary), {}
        for texts in batches:
            for at in range(0, len(texts), 500):  # small batches of lists go back at once
                part = texts[at:at + 500]
                chunks = [CHUNKS.findall(t) if t else [] for t in part.to_pylist()]
                new = list(set(chain.from_iterable(chunks)) - known.keys())
                if len(known) + len(new) > cached:
                    known, new = {}, list(set(chain.from_iterable(chunks)))
                known.update(zip(new, segment(new, pieces), strict=True))
                rows = [b"".join(map(known.__getitem__, row)) for row in chunks]
                ends = np.cumsum([0] + [len(r) // 4 for r in rows], dtype=np.int32)
                offsets = pa.array(ends, mask=np.append(np.asarray(part.is_null()), False))
                yield pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return F.arrow_udf(_typed(run), "array<int>").asNondeterministic()(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of an array of piece ids; byte pieces that aren't UTF-8 become U+FFFD."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text = load_pieces(vocabulary).text
        for rows in batches:
            ends, flat, nulls = rows.offsets.to_pylist(), rows.values.to_numpy(zero_copy_only=False), rows.is_null().to_pylist()
            yield pa.array([None if null else b"".join(map(text.__getitem__, flat[a:b].tolist())).decode(errors="replace")
                            for a, b, null in zip(ends, ends[1:], nulls, strict=False)], pa.string())

    return F.arrow_udf(_typed(run), "string").asNondeterministic()(ids)


def _typed(run):
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return run


def vocabulary_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of ``text`` in ``out``, which replaces a column of that name."""
    return docs.withColumn(out, encode(F.col(text), vocabulary))


def pieces_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its piece ids, their number, and the text decoded from them."""
    path = vocabulary_path()
    docs = encode_documents(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), path)
    return docs.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), decode(F.col("piece_ids"), path).alias("decoded"))
