"""Quality rules as a ledger of failure bits, judged by versioned policies.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule; a policy is a named, dated choice of rules, applied as a
bit mask, so policies can change or be compared without reading a text again.

Null and empty texts have no words: they fail the rules on length and no other.
Repeated rows are judged alike; other columns are carried along by ``ledger``.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouted", "n_exclaimed")

#: Rules in the order of their bits; a rule is an SQL condition, true where a document fails.
#: Names and bits are kept for good: new rules go to the end.
RULES: dict[str, str] = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 10 * n_dup_lines > 5 * n_lines",
    "shouting": "n_words > 0 and 10 * n_shouted > 4 * n_words",
    "exclamations": "n_words > 0 and 10 * n_exclaimed > 3 * n_words",
}

#: Policies by version: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_phrases"),
    "v1": ("too_short", "repeated_phrases", "odd_word_length", "symbols", "repeated_lines"),
    "v2": tuple(RULES),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    if not text:
        return (0,) * len(MEASURES)
    raw = text.encode()
    words = raw.split()
    spaces = sum(map(raw.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(triples)
    repeated, covered = 0, 0  # words of repeated windows; the first word not yet counted
    if len(counts) < len(triples):
        for at, triple in enumerate(triples):
            if counts[triple] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    shouted = sum(map(bytes.isupper, words))
    return (len(words), len(text) - spaces, sum(raw.count(c) for c in SYMBOLS), len(lines) - len(set(lines)), repeated, len(lines), shouted, len([w for w in words if w[-1] == 33]))


def _measured(texts: pa.Array) -> pa.Array:
    columns = zip(*[measure(t.as_py()) for t in texts], strict=True) if len(texts) else [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def mask(*rules: str) -> int:
    """The bits of ``rules``."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with the measurements and ``failed``, the failure bits.

    Columns of ``docs`` named like a measurement or ``failed`` are replaced.
    """
    run = F.arrow_udf(_measured, "struct<" + ",".join(f"{m}: bigint" for m in MEASURES) + ">").asNondeterministic()
    measured = docs.withColumn("measured_", run(F.col(text))).drop(text, *MEASURES, "failed")
    measured = measured.select("*", "measured_.*").drop("measured_")
    bits = [F.when(F.expr(failed), F.lit(1 << bit)).otherwise(0) for bit, failed in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(mask(*POLICIES[policy])) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that fail it alone.

    The latter would be kept without the rule. Rows are first counted by their
    bits, so only one row per distinct combination goes on.
    """
    combined = rows.groupBy(F.col("failed").bitwiseAND(mask(*POLICIES[policy])).alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask(r)).alias("bit")) for r in POLICIES[policy]]))
    fails, alone = F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("bits") == F.col("r.bit")
    return combined.select("bits", "count", each.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(fails, F.col("count")).otherwise(0)).alias("failed"), F.sum(F.when(alone, F.col("count")).otherwise(0)).alias("failed_alone"))


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: measurements, failure bits, and the verdicts of the base and latest policies."""
    rows = ledger(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return rows.select("doc_id", *MEASURES[:5], (~passes("base")).alias("base_failed"), passes("v2").alias("kept"), "failed", *MEASURES[5:])
