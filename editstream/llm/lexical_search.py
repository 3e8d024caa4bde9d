"""Ranked lexical search for a set of queries, over documents in buckets of vector length.

A document is a vector of term impacts, a query one of term weights, and a score their
product. Only the queries' terms can score, so a document keeps those alone. Documents
are ordered by the length of their vectors and cut into buckets of like length:

* by the Cauchy-Schwarz inequality a bucket whose longest vector, times the query's own
  length, can't reach the query's ``k``-th best score so far is passed over whole;
* in the other buckets the query's heaviest coordinates are multiplied out, and the same
  inequality over the rest bounds what a document can still reach;
* documents that remain are scored exactly, in integers.

The longest vectors are searched first, for a bound that all later buckets start from.
Queries are dealt into blocks of about ``block_terms`` terms, and only a block's terms,
weights and bounds are sent to the tasks.

Null and empty texts, and texts without terms, match nothing, and a query without them
has no rows. Texts are read whole. Queries that repeat an id and a text count once.
Documents that repeat an id are each ranked; equal scores go by id, null first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editstream.llm.common import plain_words, written

BUCKET, LONGEST, HEAVIEST = 2048, 8192, 4
#: Room for rounding in the bounds, which are floating-point numbers; scores are integers.
SLACK = 1.0 + 1e-9


def term_weight(documents: int, holding: int) -> int:
    """A term's weight by how many of the documents hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(times: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term's occurrences are worth in a document of ``length`` terms, in millionths."""
    norm = 50 + (50 * length * documents) // max(terms, 1)
    return (1_000_000_000 * times) // (1000 * times + 20 * norm)


class Query(NamedTuple):
    """A query's terms by falling weight, its length, and its length without the heaviest terms."""

    terms: np.ndarray
    weights: np.ndarray
    length: float
    rest: float


def weighted(terms: list[int], weights: np.ndarray) -> Query:
    at = np.array(terms, np.int64)
    at = at[np.argsort(-weights[at], kind="stable")]
    squares = weights[at].astype(float) ** 2
    return Query(at, weights[at], math.sqrt(squares.sum()), math.sqrt(squares[HEAVIEST:].sum()))


class Best:
    """The ``k`` best documents of a query so far, and the least score that can still enter."""

    def __init__(self, k: int, least: int):
        self.k, self.least = k, least
        self.scores, self.named, self.ids = (np.empty(0, t) for t in (np.int64, bool, np.int64))

    def add(self, scores: np.ndarray, named: np.ndarray, ids: np.ndarray) -> None:
        scores, named, ids = np.append(self.scores, scores), np.append(self.named, named), np.append(self.ids, ids)
        first = np.lexsort((ids, named, -scores))[:self.k]
        self.scores, self.named, self.ids = scores[first], named[first], ids[first]
        if len(first) == self.k:
            self.least = max(self.least, int(self.scores[-1]))


class Bucket:
    """Documents of like length: their impacts by document and by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        ids = batch["id"]
        self.named, self.ids = np.asarray(ids.is_valid()), ids.fill_null(0).to_numpy()
        self.lengths = batch["length"].to_numpy()
        self.ends = np.cumsum(batch["terms"].value_lengths().to_numpy())
        self.terms, self.impacts = batch["terms"].flatten().to_numpy(), batch["impacts"].flatten().to_numpy().astype(np.int64)
        by_term = np.argsort(self.terms, kind="stable")
        self.holding = np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))[by_term]
        self.worth = self.impacts[by_term]
        self.starts = np.searchsorted(self.terms[by_term], np.arange(n_terms + 1))

    def within_reach(self, query: Query, least: int) -> np.ndarray:
        """Documents whose heaviest coordinates leave room for a score of ``least``."""
        sure, used = np.zeros(len(self.ends)), np.zeros(len(self.ends))
        for term, weight in zip(query.terms[:HEAVIEST], query.weights, strict=False):
            at = slice(self.starts[term], self.starts[term + 1])
            sure[self.holding[at]] += weight * self.worth[at]
            used[self.holding[at]] += self.worth[at].astype(float) ** 2
        rest = np.sqrt(np.maximum(self.lengths ** 2 * SLACK - used, 0))
        return np.flatnonzero((sure + query.rest * rest) * SLACK >= least)

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of ``docs``; ``weights`` holds a weight for every term."""
        ends = self.ends[docs]
        sizes = ends - np.append(0, self.ends)[docs]
        at = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        total = np.append(0, np.cumsum(weights[self.terms[at]] * self.impacts[at]))
        return total[np.cumsum(sizes)] - total[np.cumsum(sizes) - sizes]


def best_documents(batches: Iterator[pa.RecordBatch], queries: list[Query], n_terms: int, bounds: list[int], k: int) -> list[Best]:
    """The ``k`` best documents of every query with a score of its bound or more."""
    best, dense = [Best(k, bound) for bound in bounds], np.zeros(n_terms, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, BUCKET):
            bucket = Bucket(batch.slice(at, BUCKET), n_terms)
            longest = bucket.lengths.max() * SLACK
            for query, found in zip(queries, best, strict=True):
                if query.length * longest < found.least:
                    continue
                docs = bucket.within_reach(query, found.least)
                dense[query.terms] = query.weights
                scores = bucket.scores(docs, dense)
                dense[query.terms] = 0
                good = scores >= found.least
                if good.any():
                    found.add(scores[good], bucket.named[docs[good]], bucket.ids[docs[good]])
    return best


def _counted(docs: DataFrame, doc_id: str, text: str, terms: dict[bytes, int]) -> DataFrame:
    """``id, n, terms, times``: a document's number of terms, and those of ``terms`` with how often it has them."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in texts:
            sizes, ends, found, times = [], [0], [], []
            for value in batch.cast(pa.binary()):
                words = plain_words(value.as_py())
                held = Counter(words)
                held = {known[w]: held[w] for w in held.keys() & known.keys()}
                sizes.append(len(words))
                found.extend(held)
                times.extend(held.values())
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (found, times)]
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n", "terms", "times"])

    counted = F.arrow_udf(count, "struct<n: bigint, terms: array<int>, times: array<int>>").asNondeterministic()
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), counted(F.col(text)).alias("c"))
    return written(rows.select("id", "c.*"), "search-terms")


def _vectors(counted: DataFrame, documents: int, terms: int) -> DataFrame:
    """``id, terms, impacts, length``, longest first, with documents of equal length spread over tasks."""

    def vector(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for n, times in batches:
            sizes = times.value_lengths().to_numpy()
            worth = impacts(times.flatten().to_numpy().astype(np.int64), np.repeat(n.to_numpy(), sizes), documents, terms)
            total, ends = np.append(0.0, np.cumsum(worth.astype(float) ** 2)), np.append(0, np.cumsum(sizes))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(worth, pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(np.sqrt(total[ends[1:]] - total[ends[:-1]]))], ["impacts", "length"])

    made = F.arrow_udf(vector, "struct<impacts: array<int>, length: double>").asNondeterministic()
    rows = counted.where(F.size("terms") > 0).select("id", "terms", made("n", "times").alias("v")).select("id", "terms", "v.*")
    spread = rows.repartitionByRange(F.desc("length"), F.xxhash64("id", "terms")).sortWithinPartitions(F.desc("length"))
    return written(spread, "search-vectors")


def _search(docs: DataFrame, queries: list[tuple[object, list[bytes]]], id_type, k: int, doc_id: str, text: str) -> DataFrame:
    """The ranking of one block of queries."""
    spark = docs.sparkSession
    terms = {w: i for i, w in enumerate(sorted({w for _, words in queries for w in words}))}
    counted = _counted(docs, doc_id, text, terms)
    documents, total = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(terms), term_weight(documents, 0), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holding)
    vectors = _vectors(counted, documents, total)
    asked = spark.sparkContext.broadcast([weighted(sorted({terms[w] for w in words}), weights) for _, words in queries])

    def ranked(rows: DataFrame, bounds: list[int]) -> DataFrame:
        least, n_terms = spark.sparkContext.broadcast(bounds), len(terms)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for query, best in enumerate(best_documents(batches, asked.value, n_terms, least.value, k)):
                ids = pa.array(best.ids, mask=~best.named)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query, np.int32)), ids, pa.array(best.scores)], ["query", "doc_id", "score"])

        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
        found = rows.mapInArrow(search, "query int, doc_id bigint, score bigint")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = ranked(vectors.orderBy(F.desc("length")).limit(LONGEST), [1] * len(queries)).where(F.col("rank") == k)
    bounds = [1] * len(queries)
    for row in first.collect():
        bounds[row.query] = row.score
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(queries)], f"query int, item_id {id_type}")
    return ranked(vectors, bounds).join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, text: str = "text", doc_id: str = "doc_id", query_text: str = "text",
           query_id: str = "item_id", block_terms: int = 50_000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query: ``item_id, rank, doc_id, score``."""
    count = F.arrow_udf(lambda texts: pa.array([len(plain_words(t.as_py())) for t in texts.cast(pa.binary())], pa.int64()), "bigint")
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct()
    asked = written(asked.withColumn("n", count("text")), "search-queries").where("n > 0")
    blocks = max(1, -(-(asked.agg(F.sum("n")).first()[0] or 0) // block_terms))
    found, kind = [], asked.schema["id"].dataType.simpleString()
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        if rows or blocks == 1:
            found.append(_search(docs, [(r.id, plain_words(r.text.encode())) for r in rows], kind, k, doc_id, text))
    return reduce(DataFrame.unionAll, found)


def search_report(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return search(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
