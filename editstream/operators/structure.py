"""Structuring raw feeds into typed edits.

The JSON feed: each message value is decoded, its envelope read strictly,
the edit line matched against the grammar and a status assigned
(``bad_json``, ``unknown_field``, ``missing_raw``, ``not_edit``, ``bad_size``,
``ok``). The delimited feed: ``channel,user`` lines split the way Java's
``String.split`` does. Both are narrow projections, so they run inside one
stage with the scan and stream as well as they batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editstream.functions.edit_line import match_edit_line, size_value
from editstream.functions.envelope import (
    ERROR_STATUSES,
    STATUSES,
    KNOWN_ENVELOPE_KEYS,
    is_json_object,
    parse_envelope,
)
from editstream.functions.flags import edit_flags
from editstream.functions.text import decode_utf8
from editstream.sources.topic import MESSAGE_KEY

ENVELOPE_COLUMNS = ["status", "channel", "raw", "time_ms", "source"]
_GROUP_NAMES = ["title", "flag_text", "diff_url", "user_name", "_size", "summary"]
EDIT_COLUMNS = ["title", "flag_text", "diff_url", "user_name", "diff_bytes", "summary"]


def parse_feed(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelope, edit fields and status for every message row.

    Output: the message key and ``timestamp``, the columns in ``keep`` (from
    the message), the decoded ``text``, ``error_text`` (the same for messages with an
    error status only), then ``status``, ``channel``, ``raw``, ``time_ms``,
    ``source``, ``title``, ``flag_text``, ``diff_url``, ``user_name``,
    ``diff_bytes``, ``summary`` and ``unknown_keys``. Copies are not removed
    here (see :func:`feed_edits`).

    Each costly step (decode, JSON parse, key scan, grammar match) is its own
    projection, so Catalyst keeps it evaluated once per row.
    """
    base = MESSAGE_KEY + ["timestamp"] + [c for c in (keep or []) if c not in MESSAGE_KEY + ["timestamp"]]
    carried = [F.col(c) for c in base]
    step = messages.select(*carried, decode_utf8("value").alias("_text"))
    carried.append(F.col("_text"))
    step = step.select(
        *carried,
        parse_envelope(F.col("_text")).alias("_j"),
        F.json_object_keys("_text").alias("_keys"),
    )
    step = step.select("*", is_json_object(F.col("_text"), F.col("_j")).alias("_obj"))
    is_object = F.col("_obj")
    known = F.array(*[F.lit(k) for k in KNOWN_ENVELOPE_KEYS])
    step = step.select(
        *carried,
        "_obj",
        F.when(is_object, F.array_except("_keys", known)).alias("unknown_keys"),
        *[F.when(is_object, F.col(f"_j.{n}")).alias(n) for n in ("channel", "raw", "source")],
        F.when(is_object, F.coalesce(F.col("_j.time").try_cast("bigint"), F.lit(0).cast("bigint"))).alias(
            "time_ms"
        ),
    )
    step, is_edit, groups = match_edit_line(step, "raw")
    step = step.select("*", is_edit.alias("_edit"), *[group.alias(name) for group, name in zip(groups, _GROUP_NAMES)])
    step = step.select("*", size_value(F.col("_size")).alias("diff_bytes"))
    status = (
        F.when(~F.col("_obj"), "bad_json")
        .when(F.size("unknown_keys") > 0, "unknown_field")
        .when(F.col("raw").isNull(), "missing_raw")
        .when(~F.col("_edit"), "not_edit")
        .when(F.col("diff_bytes").isNull(), "bad_size")
        .otherwise("ok")
    )
    step = step.select("*", status.alias("status"))
    ok = F.col("status") == "ok"
    return step.select(
        *carried[:-1],
        F.col("_text").alias("text"),
        F.when(F.col("status").isin(*ERROR_STATUSES), F.col("_text")).alias("error_text"),
        "status",
        "channel",
        "raw",
        "time_ms",
        "source",
        *[F.when(ok, F.col(c)).alias(c) for c in EDIT_COLUMNS],
        "unknown_keys",
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Remove copies of a message from rows that hold its key.

    Copies of a message are equal in every column, and so are the columns
    derived from them, so ``distinct`` over the narrow projection equals
    keeping one row per key. It plans as a hash aggregate with a map-side
    combine, where keeping the first of each key would sort.
    """
    return rows.distinct()


def status_code(status: Column) -> Column:
    """The position of a status in :data:`STATUSES`, as a small integer."""
    expr = F.lit(None).cast("int")
    for i, name in enumerate(STATUSES):
        expr = F.when(status == name, F.lit(i)).otherwise(expr)
    return expr


def feed_edits(
    messages: DataFrame, columns: list[str], statuses: tuple[str, ...] | None = ("ok",), strict: bool = False
) -> DataFrame:
    """Parsed messages, one row per distinct message, narrowed to ``columns``.

    ``statuses`` keeps only messages with those statuses (``None`` keeps all).
    The copies are removed after the projection, so the shuffle that finds
    them carries only the requested columns. The status travels as an
    aggregate value (its code) rather than a grouping key, so the status test
    stays above the aggregate: pushed into the scan it would evaluate the
    whole parse a second time. With ``strict`` the first message with an error
    status stops the job while it is parsed, before anything is shuffled.
    """
    wanted = list(dict.fromkeys(MESSAGE_KEY + columns))
    grouping = [c for c in wanted if c != "status"]
    code = status_code(F.col("status"))
    if strict:
        code = F.when(F.col("status").isin(*ERROR_STATUSES), malformed_message().cast("int")).otherwise(code)
    parsed = parse_feed(messages).select(*grouping, code.alias("_code"))
    # Every copy has the same code, so max picks it; the buffer is one int.
    deduped = parsed.groupBy(*grouping).agg(F.max("_code").alias("_code"))
    if statuses is not None:
        deduped = deduped.where(F.col("_code").isin(*[STATUSES.index(s) for s in statuses]))
    status = F.element_at(F.array(*[F.lit(s) for s in STATUSES]), F.col("_code") + 1)
    return deduped.select(*[status.alias(c) if c == "status" else F.col(c) for c in wanted])


def with_flags(edits: DataFrame, talk_from: str = "flag_text") -> DataFrame:
    """Add the ``flags`` struct computed from ``flag_text`` and ``title``."""
    return edits.withColumn("flags", edit_flags(F.col("flag_text"), F.col("title"), talk_from))


def malformed_message() -> Column:
    """Stops the job with an error that names the message and its status."""
    return F.raise_error(
        F.concat(
            F.lit("malformed message: status "), F.col("status"),
            F.lit(" at partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string"),
        )
    )


def delimited_fields(text: Column) -> tuple[Column, Column, Column]:
    """``(kept, channel, user_name)`` of a ``channel,user`` line.

    Trailing commas are removed, then the text is split on ``,``; a line is
    kept when it has exactly two fields. Nothing is trimmed or unquoted, so
    ``'a,b,,'`` gives ``('a', 'b')``, ``',b'`` gives ``('', 'b')`` and
    ``'a'``, ``'a,'``, ``','``, ``'a,,b'``, ``'a,b,c'`` and ``''`` are dropped.
    """
    parts = F.split(F.regexp_replace(text, r",+\z", ""), ",", -1)
    kept = F.coalesce(F.size(parts) == 2, F.lit(False)) & text.isNotNull()
    return kept, F.when(kept, parts.getItem(0)), F.when(kept, parts.getItem(1))


def classify_lines(messages: DataFrame) -> DataFrame:
    """Classified ``channel,user`` lines, one row per message row.

    ``outcome`` is ``null_value``, ``kept`` or ``wrong_field_count``; kept
    lines carry ``channel`` and ``user_name`` exactly as written.
    """
    step = messages.select(*MESSAGE_KEY, "timestamp", decode_utf8("value").alias("text"))
    kept, channel, user = delimited_fields(F.col("text"))
    outcome = F.when(F.col("text").isNull(), "null_value").when(kept, "kept").otherwise("wrong_field_count")
    return step.select(
        *MESSAGE_KEY, "timestamp", outcome.alias("outcome"), channel.alias("channel"), user.alias("user_name")
    )


def delimited_lines(messages: DataFrame) -> DataFrame:
    """Classified lines as in :func:`classify_lines`, one row per distinct message."""
    return distinct_rows(classify_lines(messages))
