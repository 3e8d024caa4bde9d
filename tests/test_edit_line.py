"""The fast edit-line extraction gives exactly the groups of the plain regex search."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from editstream.functions.edit_line import EDIT_LINE_PATTERN, edit_line_groups, with_edit_line_groups
from editstream.functions.envelope import parse_envelope
from editstream.functions.text import decode_utf8
from editstream.operators.structure import parse_feed
from editstream.plans.tables import feed_messages
from editstream.sources.topic import TOPIC_SCHEMA

# Hand-made lines: a second edit after a line break, the separator character,
# tabs, a carriage return, summaries that look like edit lines or end in a
# delimiter, trailing spaces, non-Latin text and a triple bracket.
ODD_LINES = [
    "x [[a]] b c * d * (+1) e\n[[f]] g h * i * (2) j",
    "[[a]]  u * v * (+5) s￿x",
    "[[a]]\tb\tc\t*\td\t*\t(+5)\t",
    "[[a]] M u * v * (+5)\r x",
    "[[a]] M u * v * (+5) see [[b]] and * c * (+7) tail text here",
    "[[a]] M u * v * (+5) x)",
    "[[a]] M u * v * (+5) ",
    "[[a]] M u * v * (+5)  ",
    "[[a]] M u * v * (+5) a * b * (+6)  long tail tail",
    "[[x]] y z * u * (+1) é漢字 ok",
    "[[a]]] b c * d * (+1) q",
    "[[a]] b c * d * (x5) " + "word " * 400,
    "no edit here at all " * 50,
]


def plain_groups(raw):
    return F.when(raw.rlike(EDIT_LINE_PATTERN), F.array(*[F.regexp_extract(raw, EDIT_LINE_PATTERN, i) for i in range(1, 7)]))


def test_fast_extraction_equals_plain_search(spark, odd_dir):
    envelopes = feed_messages(spark, odd_dir).select(parse_envelope(decode_utf8("value"))["raw"].alias("raw"))
    lines = envelopes.where(F.col("raw").isNotNull()).unionByName(
        spark.createDataFrame([(line,) for line in ODD_LINES], "raw string")
    )
    checked = with_edit_line_groups(lines, "raw", "fast").select(
        "raw", "fast", plain_groups(F.col("raw")).alias("plain"), edit_line_groups(F.col("raw")).alias("one_pass")
    )
    differ = checked.where(~F.col("fast").eqNullSafe(F.col("plain")) | ~F.col("one_pass").eqNullSafe(F.col("plain")))
    assert differ.count() == 0
    assert checked.count() > len(ODD_LINES)


def test_random_lines_equal_plain_search(spark):
    rng = random.Random(11)
    parts = ["[[", "]]", " ", " * ", "(", ")", "+", "-", "5", "12", "x", "é", "*", "] ", "[[a]] ", "M ", "u", " * (+3) ", "(+", "]] ", "\t", "\u2028"]
    lines = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(10_000)]
    lines += [f"[[{rng.choice(parts)}]] {rng.choice(parts)} u{rng.choice(parts)} * {rng.choice(parts)} * ({rng.choice(parts)}{rng.choice(parts)}) {''.join(rng.choices(parts, k=9))}" for _ in range(20_000)]
    df = spark.createDataFrame([(line,) for line in lines], "raw string")
    checked = with_edit_line_groups(df, "raw", "fast").select("raw", "fast", plain_groups(F.col("raw")).alias("plain"))
    assert checked.where(~F.col("fast").eqNullSafe(F.col("plain"))).limit(3).collect() == []
    assert checked.where(F.col("fast").isNotNull()).count() > 5000


def test_brackets_in_long_summaries_cost_little(spark):
    def seconds(end):
        df = spark.range(0, 2000, 1, 4).select(F.concat(F.lit("[[a]] M u * v * (+5) "), F.repeat(F.lit("word "), 1200), F.lit(end)).alias("raw"))
        start = time.perf_counter()
        assert with_edit_line_groups(df).where(F.col("_g")[4] == "5").count() == 2000
        return time.perf_counter() - start

    seconds("")
    assert seconds("(see [[talk]] * x)") < 5 * seconds("") + 1


def test_generated_code_of_a_parse_is_small_enough_to_compile(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes for ever."""
    messages = spark.createDataFrame([], TOPIC_SCHEMA)
    parse_feed(messages).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
