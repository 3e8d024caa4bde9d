"""Benchmark decontamination with a suffix automaton over the test items.

All test items become one automaton over word ids. Each document's words are
streamed through it once while the length of the longest match that ends at the
current word is kept. Where that length reaches the window (ten words, or the
whole item if it is shorter), the matched words are marked.

The automaton is broadcast, so its size is bounded: items are dealt into blocks of
about ``block_words`` words, and a task builds the automaton of each. With several
blocks, documents pass one automaton after another, each in a job of its own that
writes its marks out, so that no process holds more than one automaton at a time.

Null and empty texts have no words and no hits. Repeated items count once by
their id; items without an id still mark words but are not listed. Repeated
documents are each judged, and extra columns are carried or ignored untouched.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.llm.common import WORD_BYTES, fresh_name, plain_words, written

_MARKS = "struct<n_words: bigint, spans: array<int>, items: array<string>>"


class ItemAutomaton:
    """Generalised suffix automaton of word sequences with window ends marked."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words]) for item, words in items if words]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: By state: window length -> ids of the items that have the window.
        self.ends: dict[int, dict[int, set[str]]] = {}
        for item, words in coded:
            self._mark(item, words, min(window, len(words)))
        self.shortest = min((min(window, len(words)) for _, words in coded), default=0)
        #: By state: the nearest state with window ends on the way to the root.
        self.output = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.output[state] = state if state in self.ends else self.output[self.link[state]]

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly ``state``'s longest string plus ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        added = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = added
            last = self.link[last]
        if last >= 0:
            self.link[added] = self._split(last, word)
        return added

    def _mark(self, item: str | None, words: list[int], size: int) -> None:
        state = 0
        for at, word in enumerate(words):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if at + 1 >= size:
                found = self.ends.setdefault(state, {}).setdefault(size, set())
                if item is not None:
                    found.add(item)

    def match(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Marked words as flat, merged [start, end) pairs, and the items met."""
        spans: list[int] = []
        items: set[str] = set()
        if not self.shortest or len(words) < self.shortest:
            return spans, items
        known = np.fromiter((self.ids.get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known >= 0, [False])).astype(np.int8)))
        for start, end in edges.reshape(-1, 2):
            if end - start >= self.shortest:  # no window fits into a shorter run of known words
                self._stream(known[start:end].tolist(), int(start), spans, items)
        return spans, items

    def _stream(self, words: list[int], offset: int, spans: list[int], items: set[str]) -> None:
        state = matched = 0
        for at, word in enumerate(words, offset + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            longest, found = 0, self.output[state]
            while found > 0:
                for size, names in self.ends[found].items():
                    if size <= matched:
                        longest = max(longest, size)
                        items |= names
                found = self.output[self.link[found]]
            if longest:
                start = at - longest
                while spans and spans[-2] >= start:  # a longer window may reach over earlier spans
                    del spans[-2:]
                if spans and spans[-1] >= start:
                    spans[-1] = at
                else:
                    spans += [start, at]


def merge_spans(spans: list[int]) -> list[int]:
    """Flat [start, end) pairs in order, with those that touch joined."""
    merged: list[int] = []
    for start, end in sorted(zip(spans[::2], spans[1::2], strict=True)):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [start, end]
    return merged


def item_automata(items: DataFrame, item_id: str, text: str, window: int, block_words: int) -> DataFrame:
    """``block, automaton`` (pickled): the items dealt by a hash into blocks of about ``block_words`` words."""
    count = F.arrow_udf(lambda texts: pa.array([len(plain_words(t.as_py())) for t in texts], pa.int64()), "bigint")
    named = items.select(F.col(item_id).cast("string").alias("item"), F.encode(text, "UTF-8").alias("text")).distinct()
    named = written(named.withColumn("n_words", count("text")), "leak-items").where("n_words > 0")
    blocks = -(-(named.agg(F.sum("n_words")).first()[0] or 0) // block_words)

    def build(block: pa.Table) -> pa.Table:
        automaton = ItemAutomaton([(i.as_py(), plain_words(t.as_py())) for i, t in zip(block["item"], block["text"], strict=True)], window)
        return pa.table({"block": block["block"][:1], "automaton": pa.array([pickle.dumps(automaton)], pa.binary())})

    dealt = named.select("item", "text", F.pmod(F.xxhash64("item", "text"), F.lit(max(blocks, 1))).alias("block"))
    return written(dealt.groupBy("block").applyInArrow(build, "block bigint, automaton binary"), "leak-automata")


def _matcher(spark: SparkSession, automaton: ItemAutomaton):
    shared = spark.sparkContext.broadcast(automaton)

    @F.arrow_udf(_MARKS)
    def marks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = shared.value
        for texts, earlier in batches:
            out = []
            for text, before in zip(texts.cast(pa.binary()), earlier, strict=True):
                words, before = plain_words(text.as_py()), before.as_py()
                spans, items = known.match(words)
                if before:
                    spans, items = merge_spans(spans + before["spans"]), items | set(before["items"])
                out.append({"n_words": len(words), "spans": spans, "items": sorted(items)})
            yield pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))

    return marks.asNondeterministic()  # so that no filter makes it run twice


def mark_leaks(docs: DataFrame, items: DataFrame, out: str = "leak", window: int = 10, text: str = "text",
               item_id: str = "item_id", item_text: str = "text", block_words: int = 200_000) -> DataFrame:
    """``docs`` with a struct column ``out``: word count, marked word spans and items met.

    ``spans`` holds flat [start, end) word positions, ``items`` the sorted ids.
    """
    spark, none = docs.sparkSession, F.lit(None).cast(_MARKS)
    automata = item_automata(items, item_id, item_text, window, block_words)
    blocks = [r.block for r in automata.select("block").orderBy("block").collect()]

    def matcher(block: int):
        return _matcher(spark, pickle.loads(automata.where(F.col("block") == block).first().automaton))

    if len(blocks) == 1:
        return docs.withColumn(out, matcher(blocks[0])(F.col(text), none))
    nothing = _matcher(spark, ItemAutomaton([], window))  # counts the words and joins earlier marks
    if not blocks:
        return docs.withColumn(out, nothing(F.col(text), none))
    row, before = fresh_name(docs, "row_"), fresh_name(docs, "before_")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "leak-documents")
    found = [written(rows.select(row, matcher(block)(F.col(text), none).alias("m")).where(F.size("m.spans") > 0), "leak-marks") for block in blocks]
    joined = F.struct(F.lit(0).cast("bigint").alias("n_words"), F.flatten(F.collect_list("m.spans")).alias("spans"), F.flatten(F.collect_list("m.items")).alias("items"))
    marks = reduce(DataFrame.unionAll, found).groupBy(row).agg(joined.alias(before))
    return rows.join(marks, row, "left").withColumn(out, nothing(F.col(text), F.col(before))).drop(row, before)


def marked_words(spans):
    """Number of words that flat [start, end) pairs cover."""
    return F.aggregate(F.transform(spans, lambda at, i: F.when(i % 2 == 1, at).otherwise(-at)), F.lit(0).cast("bigint"), lambda a, b: a + b)


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5, text: str = "text", **options) -> DataFrame:
    """``docs`` without the marked spans; documents marked beyond ``max_coverage`` go.

    A span is cut from its first word's start to its last word's end; all other
    characters stay as they are.
    """
    leak = fresh_name(docs, "leak")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return pa.array([without_words(t.as_py(), m.as_py()) for t, m in zip(texts.cast(pa.binary()), marks, strict=True)], pa.string())

    spans = F.col(leak)["spans"]
    marked = mark_leaks(docs, items, leak, window, text, **options)
    kept = marked.where(marked_words(spans) <= max_coverage * F.col(leak)["n_words"])
    return kept.withColumn(text, F.when(F.size(spans) == 0, F.col(text)).otherwise(cut(F.col(text), spans))).drop(leak)


def without_words(text: bytes | None, spans: list[int]) -> str | None:
    """``text`` without the words at flat [start, end) positions and what lies between them."""
    if text is None or not spans:
        return text.decode() if text is not None else None
    spaces = np.frombuffer(b" " + text.translate(WORD_BYTES) + b" ", np.uint8) == 32
    starts = np.flatnonzero(spaces[:-1] & ~spaces[1:])
    ends = np.flatnonzero(~spaces[:-1] & spaces[1:])
    kept, at = [], 0
    for start, end in zip(spans[::2], spans[1::2], strict=True):
        kept.append(text[at:starts[start]])
        at = ends[end - 1]
    return b"".join([*kept, text[at:]]).decode()


def leak_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    leak = F.col("leak")
    found = mark_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).select("doc_id", "leak")
    n_hit = marked_words(leak["spans"])
    return found.select(
        "doc_id", leak["n_words"].alias("n_words"), n_hit.alias("n_hit"), F.size(leak["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(leak["items"], ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), leak["spans"].alias("spans"),
    )
