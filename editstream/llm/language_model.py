"""Document likelihood from a lattice over all subword segmentations.

The pieces of an existing vocabulary get log probabilities by expectation
maximisation over all distinct training words, each counted once: what the pieces
have to spell are words not seen before. The vocabulary's own scores are where this
starts and have no weight of their own in the result. A word's probability is then the sum over all its segmentations, found by a forward
recursion in log space, with the training word itself as one more arc:

    P(word) = max(c - d, 0) / N + (d * V / N) * (m * A(word) + (1 - m) * sum over segmentations of their pieces)

(c: the word's count, N: all tokens, V: distinct words, d: a discount, A: the word's
share of the tokens of all kinds of text, m: its weight). The end of a text is a token
with its share of N. A text's probability is the product over its tokens, which equals
the sum over all segmentations that keep white space apart.

Where training texts have a kind, such as their language, each kind has counts and
piece probabilities of its own, and a text's probability is also summed over the
kinds, weighted by their share of the training texts. The kind of a text that is
scored isn't looked at. The most frequent kinds stand alone, at most ``most_kinds``;
texts of all others, or of none, form one more.

Words are counted in one pass and scored once each. Scores of the most frequent
words, at most ``head``, go to every task; all other words of a text are looked up
by a join. So the driver and the tasks hold tables of bounded size only.

Null and empty texts are one end token. Repeated rows are scored and, if they are
for training, learned from once each. Without any training text the counts are
zero and all pieces are equally likely.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.llm.common import spaced_words, written
from editstream.llm.subword import Pieces, by_length, load_pieces, prefix_hashes, vocabulary_path

LOG10 = math.log(10)


class Lattice:
    """Log probabilities of a batch of words of one length, for each column of ``scores``."""

    def __init__(self, codes: np.ndarray, pieces: Pieces, scores: np.ndarray, floor: np.ndarray):
        self.arcs, self.size = [], scores.shape
        hashes, (count, length) = prefix_hashes(codes), codes.shape
        self.forward = np.zeros((count, length + 1, scores.shape[1]))
        for end in range(1, length + 1):
            key, known, first = pieces.ending_at(hashes, end)
            spelled = known[:, -1].copy()
            known[:, -1] = True  # any character can stand alone
            row, start = np.nonzero(known)
            key, start = key[row, start], start + first
            alone = (start == end - 1) & ~spelled[row]
            score = np.where(alone[:, None], floor, scores[key])
            self.arcs.append((row, start, key, ~alone, score))
            self.forward[:, end] = np.logaddexp.reduceat(self.forward[row, start] + score, np.searchsorted(row, np.arange(count)))

    def expected(self) -> np.ndarray:
        """Expected uses of each piece over all segmentations of the words."""
        counts = np.zeros(self.size)
        backward = np.full_like(self.forward, -np.inf)
        backward[:, -1] = 0.0
        for end in range(len(self.arcs), 0, -1):
            row, start, key, known, score = self.arcs[end - 1]
            onward = score + backward[row, end]
            use = np.exp(self.forward[row, start] + onward - self.forward[row, -1])
            for column in range(self.size[1]):
                counts[:, column] += np.bincount(key[known], use[known, column], self.size[0])
            backward[row, start] = np.logaddexp(backward[row, start], onward)
        return counts


def lattices(words: list[str], pieces: Pieces, scores: np.ndarray, floor: np.ndarray) -> Iterator[tuple[np.ndarray, Lattice]]:
    """The words' lattices in batches of one length; each word starts with a space."""
    for at, codes in by_length([" " + w for w in words]):
        for part in range(0, len(at), 4096):
            yield at[part:part + 4096], Lattice(codes[part:part + 4096], pieces, scores, floor)


def _columns(prefix: str, kinds: int) -> list[str]:
    return [f"{prefix}{k}" for k in range(kinds)]


def word_counts(docs: DataFrame, text: str, kind: Column, kinds: int, most: int = 500_000) -> DataFrame:
    """``word, n`` and training uses by kind, ``c0, c1...``; ``kind`` is -1 for texts not to learn from.

    Tasks hold ``most`` words or one batch's.
    """
    names = _columns("c", kinds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in range(kinds + 1)]

        def rows() -> pa.RecordBatch:
            words = list(set().union(*counts))
            uses = np.array([[c[w] for w in words] for c in counts], np.int64)
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), *map(pa.array, (uses.sum(axis=0), *uses[:-1]))], ["word", "n", *names])

        for batch in batches:
            for value, own in zip(batch["text"].cast(pa.binary()), batch["kind"].to_pylist(), strict=True):
                counts[own].update(spaced_words(value.as_py()))
            if sum(map(len, counts)) > most:
                yield rows()
                counts = [Counter() for _ in range(kinds + 1)]
        yield rows()

    parts = docs.select(F.col(text).alias("text"), kind.alias("kind")).mapInArrow(count, "word string, " + ", ".join(f"{c} bigint" for c in ["n", *names]))
    return parts.groupBy("word").agg(*[F.sum(c).alias(c) for c in ["n", *names]])


def fit_pieces(words: DataFrame, vocabulary: str, kinds: int, rounds: int = 2, unseen: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Log probability by kind of each piece, and of a character without one, from the training words.

    Each piece has ``unseen`` uses on top of those found.
    """
    pieces, names = load_pieces(vocabulary), _columns("c", kinds)
    scores, floor = np.repeat(pieces.scores[:, None], kinds, axis=1), np.full(kinds, pieces.floor)
    for _ in range(rounds):
        known = words.sparkSession.sparkContext.broadcast((scores, floor))

        def expect(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            own, (scores, floor) = load_pieces(vocabulary), known.value
            total = np.zeros(scores.shape)
            for batch in batches:
                for k, name in enumerate(names):
                    seen = batch["word"].filter(pa.array(batch[name].to_numpy() > 0)).to_pylist()
                    for _, lattice in lattices(seen, own, scores[:, [k]], floor[[k]]):
                        total[:, [k]] += lattice.expected()
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["piece", "uses"])

        found = words.select("word", *names).mapInArrow(expect, "piece bigint, uses double")
        found = found.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()  # at most one row per piece and kind
        uses = np.full(scores.shape, unseen)
        uses.ravel()[found["piece"].to_numpy()] += found["uses"].to_numpy()
        total = uses.sum(axis=0) + 1.0
        scores, floor = np.log(uses / total), np.log(1.0 / total) - math.log(0x110000)
    return scores, floor


def score_words(words: DataFrame, vocabulary: str, ends: list[int], discount: float = 0.75, shared: float = 0.1, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Log10 probabilities of words and of a text's end; ``ends`` holds the number of training texts by kind.

    Words have columns ``word, n, known, base`` (smoothed count) and ``s0, s1...`` (lattice, by kind);
    the end has a row of ``known, base, s0...``.
    """
    kinds = len(ends)
    names = _columns("c", kinds)
    learned = sum(map(F.col, names))
    sums = words.agg(F.count(F.when(learned > 0, 1)), *[F.sum(c) for c in names], *[F.count(F.when(F.col(c) > 0, 1)) for c in names]).first()
    sizes, distinct = np.array([s or 0 for s in sums[1:kinds + 1]]) + ends, np.array(sums[kinds + 1:])
    tokens, smooth = int(sizes.sum()), int(sizes.sum()) + sums[0] + (sum(ends) > 0) + 1
    known = words.sparkSession.sparkContext.broadcast(fit_pieces(words, vocabulary, kinds, rounds))
    some = np.maximum(sizes, 1)
    rest = np.where(distinct > 0, discount * distinct / some, 1.0 / (some + 1))
    shared = shared if tokens > sum(ends) else 0.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(vocabulary)
        for batch in batches:
            count, spelled = np.stack([batch[c].to_numpy() for c in names], axis=1), np.empty((batch.num_rows, kinds))
            for at, lattice in lattices(batch["word"].to_pylist(), pieces, *known.value):
                spelled[at] = lattice.forward[:, -1]
            total = count.sum(axis=1)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(count - discount, 0) / some + rest * shared * total[:, None] / max(tokens, 1))
            both = np.logaddexp(whole, spelled + np.log(rest * (1 - shared))) / LOG10
            out = [batch["word"], batch["n"], *map(pa.array, ((total > 0).astype(float), np.log10((total + 1) / smooth), *both.T))]
            yield pa.RecordBatch.from_arrays(out, ["word", "n", "known", "base", *_columns("s", kinds)])

    schema = "word string, n bigint, " + ", ".join(f"{c} double" for c in ["known", "base", *_columns("s", kinds)])
    end = np.array([sum(ends) > 0, math.log10((sum(ends) + 1) / smooth), *np.log10(np.maximum(ends, 0.5) / some)])
    return words.select("word", "n", *names).mapInArrow(score, schema), end


def training_kinds(docs: DataFrame, training: Column, kind: Column | None, most_kinds: int) -> tuple[Column, list[int]]:
    """The number of each text's kind, -1 for texts not to learn from, and the training texts of each kind."""
    ends = docs.where(training).count()
    top = [] if kind is None else docs.where(training & kind.isNotNull()).groupBy(kind.alias("kind")).count().orderBy(F.desc("count"), "kind").limit(most_kinds).collect()
    counts = [r["count"] for r in top]
    number = F.lit(len(top))
    for k, row in enumerate(top):
        number = F.when(kind == F.lit(row.kind), k).otherwise(number)
    rest = ends - sum(counts)
    return F.when(training, number).otherwise(-1), counts + [rest] * (rest > 0 or not counts)


def score_documents(docs: DataFrame, training: Column, vocabulary: str, doc_id: str = "doc_id", text: str = "text", kind: Column | None = None,
                    head: int = 200_000, rounds: int = 2, most_kinds: int = 7) -> DataFrame:
    """One row per document: ``doc_id, train, n_tokens, n_known, train_tokens, base_score, score``."""
    number, ends = training_kinds(docs, training, kind, most_kinds)
    words = written(word_counts(docs, text, number, len(ends)), "lm-words")
    scores, end = score_words(words, vocabulary, ends, rounds=rounds)
    scored = written(scores, "lm-scores")
    tokens = (words.agg(sum(F.sum(c) for c in _columns("c", len(ends)))).first()[0] or 0) + sum(ends)
    sums = ["known", "base", *_columns("s", len(ends))]
    frequent = scored.orderBy(F.desc("n"), "word").limit(head).select("word", *sums).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast([frequent[0].cast(pa.binary()).to_pylist(), np.array([c.to_numpy() for c in frequent.columns[1:]], float)])

    def add(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, values = shared.value
        place = {w: i for i, w in enumerate(names)}
        for texts in batches:
            sizes, totals, rare = [], [], []
            for value in texts.cast(pa.binary()):
                words = spaced_words(value.as_py())
                at = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
                sizes.append(len(words) + 1)
                totals.append(values[:, at[at >= 0]].sum(axis=1) + end)
                rare.append([words[i] for i in np.flatnonzero(at < 0)])
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string())), *map(pa.array, np.array(totals).reshape(-1, len(end)).T)],
                ["n_tokens", "rare", *sums])

    add.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    run = F.arrow_udf(add, "struct<n_tokens: bigint, rare: array<string>, " + ", ".join(f"{c}: double" for c in sums) + ">").asNondeterministic()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), training.alias("train"), run(F.col(text)).alias("s"))
    rows = written(rows.select("row", "doc_id", "train", "s.*"), "lm-documents")
    rare = rows.select("row", F.explode("rare").alias("word")).join(scored, "word").groupBy("row").agg(*[F.sum(scored[c]).alias(f"rare_{c}") for c in sums])
    total = {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0)) for c in sums}
    shares = np.log10(np.maximum(ends, 1) / max(sum(ends), 1)).tolist()
    joint = F.array(*[total[c] + F.lit(share) for c, share in zip(sums[2:], shares, strict=True)])
    rows = rows.drop("rare").join(rare, "row", "left").select("doc_id", "train", "n_tokens", total["known"].cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                                                              total["base"].alias("base_score"), joint.alias("joint"))
    best = F.array_max("joint")
    return rows.withColumn("score", best + F.log10(F.aggregate("joint", F.lit(0.0), lambda s, x: s + F.pow(F.lit(10.0), x - best)))).drop("joint")


def likelihood_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents, learned from six in seven of them by a checksum of the id."""
    held_out = F.pmod(F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")), F.lit(7)) == 2
    scored = score_documents(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out, vocabulary_path(), kind=F.col("lang"))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
