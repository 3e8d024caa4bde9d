"""Multi-party chat rendering: every speaker's dialogue seen from the speaker's side.

For each speaker the dialogue is written with that speaker's turns as
``assistant``, everybody else as a named ``user`` and system turns as ``system``.
``trained`` holds the character spans of the speaker's own contents: the mask of
what a model learns from.

Every speaker sees the whole dialogue, however long it is, so a task must be able to
hold one dialogue. Where a model reads only so many turns at once, ``segment`` cuts at
fixed turn numbers: each segment is rendered for all speakers of the dialogue, the
silent ones too, and starts with the system turns that came before it.

Turns are in order of turn number, null first, then role and text. Repeated turns
count once. Rows without a dialogue id are dialogues of their own. A null text is
an empty turn, a null or empty role is the speaker ``unknown``. The characters
``<|`` in a text or name become ``< |``, so that no turn can forge a marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", segment: int | None = None, system: str = "system") -> DataFrame:
    """One row per dialogue and speaker in it or, with ``segment``, per segment of so many turn numbers.

    Columns: ``conv_id``, ``segment`` (its number, 0 for a whole dialogue), ``speaker``, ``n_turns``,
    ``text``, and ``trained``, an array of ``start, end`` character positions.
    """
    name = F.when(F.coalesce(F.col(speaker), F.lit("")) == "", F.lit("unknown")).otherwise(F.col(speaker))
    alone = F.when(F.col(conv_id).isNull(), F.xxhash64(turn, speaker, text))
    grouped = turns.groupBy(F.col(conv_id).alias("conv_id"), alone.alias("alone")).agg(
        F.sort_array(F.collect_set(F.struct(F.col(turn).alias("turn"), name.alias("name"), _plain(F.coalesce(F.col(text), F.lit(""))).alias("text")))).alias("turns"))
    speakers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["name"]), lambda n: n != system))
    seen = grouped.select("conv_id", F.lit(0).cast("bigint").alias("segment"), "turns", speakers.alias("speakers"))
    if segment is not None:
        def number(t: Column) -> Column:
            return F.coalesce(F.floor(t["turn"] / segment), F.lit(0))

        seen = seen.withColumn("segment", F.explode(F.array_distinct(F.transform("turns", number))))
        seen = seen.withColumn("turns", F.filter("turns", lambda t: (number(t) == F.col("segment")) | ((number(t) < F.col("segment")) & (t["name"] == system))))
    seen = seen.select("conv_id", "segment", "turns", F.explode("speakers").alias("speaker"))

    def parts(t: Column) -> Column:
        own = t["name"] == F.col("speaker")
        head = F.when(own, F.lit("assistant")).when(t["name"] == system, F.lit("system")).otherwise(F.concat(F.lit("user name="), _plain(t["name"])))
        return F.struct(own.alias("own"), F.concat(F.lit(START), head, F.lit("\n")).alias("head"), t["text"].alias("text"))

    seen = seen.withColumn("parts", F.transform("turns", parts))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        first = done["at"] + F.length(part["head"])
        last = first + F.length(part["text"])
        span = F.array(F.struct(first.alias("start"), last.alias("end")))
        return F.struct((last + len(END)).alias("at"), F.when(part["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    rendered = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    return seen.select("conv_id", "segment", "speaker", F.size("turns").alias("n_turns"), rendered.alias("text"), F.aggregate("parts", start, step)["spans"].alias("trained"))


def perspectives_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation from every speaker's side, with the spans to train on."""
    return rotate_perspectives(spark.read.parquet(f"{tables}/conversations.parquet"))
