"""Exact repeats of at least 50 bytes, found with run-length indexes.

A byte goes when a 50-byte string that covers it also starts in a document with a
smaller id. Strings are judged on the texts as given; matches never cross documents.

0. Texts equal to one with a smaller id go as a whole; only the first is looked into.
1. Each 50-byte window is named by the least hash of the 20-byte strings in it. Equal
   windows have equal names, and neighbours mostly share one, so a text has one name
   per 16 bytes or so. Only names that occur under two ids can belong to repeats.
2. Runs of windows with such a name, of up to 81 bytes, are brought together by name,
   in the order of document ids. A run seen before under a smaller id goes as a whole.
3. All different runs of names with several surroundings form a run-length index, and
   those new to it are streamed through it: wherever 50 or more bytes match a run of a
   document with a smaller id, the window goes. This finds where repeats begin and end.

A name that very many documents have is crowded: a common string in ever new surroundings.
Comparing its runs in one task would take the square of their number, so they are cut into
single windows, each with a name of its own, and equal ones meet wherever there is room.

Runs are handled in batches; what a task keeps between batches are the different runs
of one name, not their copies. Texts travel compressed.

Ids are integers. Documents without id are kept whole and aren't compared. Null texts
have no bytes. Rows with one id, repeated or not, never remove each other's bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.llm.common import text_key, written
from editstream.llm.run_index import RunIndex

LENGTH, PART, MOST_WINDOWS, MOST_IDS = 50, 20, 32, 50_000


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - width + step], values[width - step:]) if step < width else values


def window_names(text: bytes) -> np.ndarray:
    """For each 50-byte window: the least hash of the 20-byte strings in it."""
    count = len(text) - PART + 1
    if len(text) < LENGTH:
        return np.empty(0, np.int64)
    words = np.lib.stride_tricks.as_strided(np.frombuffer(text, np.uint8)[:8].view("<u8"), (len(text) - 7,), (1,))
    mixed = words[:count] * np.uint64(0x9E3779B97F4A7C15)
    for at in (8, PART - 8):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[at:at + count] * np.uint64(0x94D049BB133111EB)
    # 48 bits are enough: two strings of one name only cost a comparison, and short names travel lighter.
    return (_slide(mixed ^ (mixed >> np.uint64(32)), LENGTH - PART + 1) >> np.uint64(16)).view(np.int64)


def named_runs(text: bytes, wanted: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Position, name and bytes of each run of windows whose name is wanted.

    A crowded name, which is wanted as its complement, gives single windows named by all their bytes.
    """
    names = window_names(text)
    starts = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
    ends = np.append(starts[1:], len(names))
    pick, crowded = np.isin(names[starts], wanted), np.isin(~names[starts], wanted[wanted < 0])
    single = [at for start, end in zip(starts[crowded].tolist(), ends[crowded].tolist(), strict=True) for at in range(start, end)]
    windows = [(at, ~(zlib.crc32(text[at:at + LENGTH]) << 16 | int(names[at]) & 0xFFFF), text[at:at + LENGTH]) for at in single]
    return windows + [(at, int(names[start]), text[at:min(at + MOST_WINDOWS, end) + LENGTH - 1])
            for start, end in zip(starts[pick].tolist(), ends[pick].tolist(), strict=True) for at in range(start, end, MOST_WINDOWS)]


def _shared_names(batches: Iterator[pa.RecordBatch], most_ids: int) -> Iterator[pa.RecordBatch]:
    """Rows whose name has several ids, from rows in order of name and id; some come twice.

    Names with more than ``most_ids`` rows are crowded and come as their complement.
    """
    held, crowded = np.empty((2, 0), np.int64), None  # the last name's rows, or its first one once it is crowded
    for batch in chain(batches, [None]):
        rows = held if batch is None else np.concatenate((held, np.stack([batch["name"].to_numpy(), batch["id"].to_numpy()])), axis=1)
        if not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.concatenate(([True], rows[0, 1:] != rows[0, :-1])))
        sizes = np.diff(np.append(starts, rows.shape[1]))
        many = (sizes > most_ids) | (rows[0, starts] == crowded)
        later = rows[1] != np.repeat(rows[1, starts], sizes)
        later[starts] = np.logical_or.reduceat(later, starts)
        held, crowded = (rows[:, starts[-1]:][:, :1], rows[0, -1]) if many[-1] else (rows[:, starts[-1]:], None)
        if batch is not None and not many[-1]:
            later[starts[-1]:] = False  # more rows of this name may follow
        names = np.where(np.repeat(many, sizes), ~rows[0], rows[0])
        yield pa.RecordBatch.from_arrays([pa.array(rows[1, later]), pa.array(names[later])], ["id", "name"])


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            rows = [r for r in batch.slice(first, 500).to_pylist() if r["names"]]
            found = [(r["id"], r["text_key"], *run) for r in rows for run in named_runs(unpack(r["packed"]), np.array(r["names"], np.int64))]
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()), strict=True)], ["id", "text_key", "at", "name", "run"])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from runs in order of name and document id."""
    name, seen = None, {}  # the different runs of the current name, with their least document id
    for batch in batches:
        ids, keys, at, names, runs = (batch[c].to_pylist() for c in ("id", "text_key", "at", "name", "run"))
        out, fresh = [], []
        for row in range(len(ids)):
            if names[row] != name:
                name, seen = names[row], {}
            first = seen.setdefault(runs[row], ids[row])
            if first < ids[row]:
                out.append((ids[row], keys[row], at[row], at[row] + len(runs[row])))
            else:
                fresh.append((row, seen))
        # Ids come in order: a name's first one has no earlier document to be compared with.
        fresh = [(row, group) for row, group in fresh if next(iter(group.values())) < ids[row]]
        if fresh:
            rivals = {id(group): group for _, group in fresh}.values()
            fresh = [row for row, _ in fresh]
            strings = [(run, first) for group in rivals for run, first in group.items()]
            index = RunIndex([s[0] for s in strings], np.array([s[1] for s in strings], np.int64), LENGTH)
            firsts = index.first_owners([runs[row] for row in fresh], np.iinfo(np.int64).max)
            for row, owners in zip(fresh, firsts, strict=True):
                gone = np.concatenate(([0], owners < ids[row], [0])).astype(np.int8)
                for start, end in np.flatnonzero(np.diff(gone)).reshape(-1, 2).tolist():
                    out.append((ids[row], keys[row], at[row] + start, at[row] + end + LENGTH - 1))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], ["id", "text_key", "start", "end"])


def _packed(text: Column) -> Column:
    def pack(texts: pa.Array) -> pa.Array:
        press = zstandard.ZstdCompressor(level=1).compress
        return pa.array([None if t is None else press(t) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    return F.arrow_udf(pack, "binary").asNondeterministic()(text)


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("id"), text_key(F.col(text)).alias("text_key"), _packed(F.col(text)).alias("packed"))


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", most_ids: int = MOST_IDS) -> DataFrame:
    """Per document id: ``spans``, structs of text key and the byte range to remove.

    Names of more than ``most_ids`` documents are crowded; the bytes to remove are the same whatever it is.
    """
    texts = docs.where(F.col(doc_id).isNotNull() & (F.octet_length(text) >= LENGTH)).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    keys = texts.select("id", text_key(F.col("text")).alias("text_key"), F.xxhash64(F.lit("second"), "text").alias("second"), F.octet_length("text").alias("size"))
    keys = written(keys.distinct(), "repeats-keys")
    firsts = written(keys.groupBy("text_key", "second", "size").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"), "repeats-copies")
    copies = written(keys.join(firsts, ["text_key", "second", "size"]).where("id > first").select("id", "text_key", F.lit(0).alias("start"), F.col("size").alias("end")), "repeats-whole")

    def names(values: pa.Array) -> pa.Array:
        return pa.array([np.unique(window_names(t.as_py())) for t in values.cast(pa.binary())], pa.list_(pa.int64()))

    named = texts.select("id", F.explode(F.arrow_udf(names, "array<bigint>").asNondeterministic()("text")).alias("name"))
    shared = named.repartition("name").sortWithinPartitions("name", "id").mapInArrow(lambda batches: _shared_names(batches, most_ids), "id bigint, name bigint")
    wanted = shared.groupBy("id").agg(F.collect_set("name").alias("names"))
    # An id has one text as a rule; where it has more, only an id that is a copy in full is left out.
    whole = copies.groupBy("id").agg(F.countDistinct("text_key").alias("n")).join(keys.groupBy("id").agg(F.countDistinct("text_key").alias("n")), ["id", "n"]).select("id")
    wanted = wanted.join(whole, "id", "left_anti")
    # A left join, so that this shuffle of the texts is the one that the removal uses again.
    runs = _texts(docs, doc_id, text).join(wanted, "id", "left").mapInArrow(_cut_runs, "id bigint, text_key bigint, at int, name bigint, run binary")
    spans = runs.repartition("name").sortWithinPartitions("name", "id").mapInArrow(_judge, "id bigint, text_key bigint, start int, end int")
    return spans.union(copies).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end", "text_key"))).alias("spans"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the bytes left.

    A cut may fall inside a character, so ``kept`` is binary.
    """
    marked = _texts(docs, doc_id, text).join(repeated_spans(docs, doc_id, text), "id", "left")
    own = F.filter("spans", lambda span: span["text_key"] == F.col("text_key"))

    def cut(packed: pa.Array, spans: pa.Array) -> pa.Array:
        unpack, out = zstandard.ZstdDecompressor().decompress, []
        for value, found in zip(packed.to_pylist(), spans.to_pylist(), strict=True):
            value = unpack(value) if value is not None else b""
            kept, at, removed, count = [], 0, 0, 0
            for span in found or ():
                if span["start"] > at or not count:
                    kept.append(value[at:span["start"]])
                    at, count = span["start"], count + 1
                removed += max(0, span["end"] - at)
                at = max(at, span["end"])
            out.append({"n_bytes": len(value), "n_removed": removed, "n_spans": count, "kept": b"".join([*kept, value[at:]])})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    run = F.arrow_udf(cut, "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>").asNondeterministic()
    return marked.select(F.col("id").alias("doc_id"), run("packed", own).alias("cut")).select("doc_id", "cut.*")


def repeats_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: bytes, bytes in earlier documents' passages, removed spans, and a hash of the rest."""
    found = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
