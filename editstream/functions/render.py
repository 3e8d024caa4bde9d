"""Text forms of results: counter lines and the fixed edit record text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_PREFIX = "Count: "


def count_line(n: Column) -> Column:
    """``'Count: N'`` with N in decimal."""
    return F.concat(F.lit(COUNT_PREFIX), n.cast("string"))


def edit_text_line(
    channel: Column,
    raw: Column,
    time_ms: Column,
    source: Column,
    title: Column,
    user_name: Column,
    flag_text: Column,
    diff_bytes: Column,
    diff_url: Column,
    summary: Column,
    flags: Column,
) -> Column:
    """The fixed text form of an edit record.

    ``Edit{channel='C', raw='R', time=T, ..., flags=Flags{isMinor=a, ...}}``:
    strings single-quoted without escaping (a null prints as ``null``),
    numbers in decimal, booleans as ``true``/``false``.
    """
    template = (
        "Edit{channel='%s', raw='%s', time=%d, source='%s', title='%s', user='%s', "
        "unparsedFlags='%s', diffBytes=%d, diffUrl='%s', summary='%s', flags=%s}"
    )
    flags_text = F.when(flags.isNull(), F.lit("null")).otherwise(
        F.format_string(
            "Flags{isMinor=%b, isNew=%b, isUnpatrolled=%b, isBotEdit=%b, isSpecial=%b, isTalk=%b}",
            flags["is_minor"], flags["is_new"], flags["is_unpatrolled"],
            flags["is_bot_edit"], flags["is_special"], flags["is_talk"],
        )
    )
    return F.format_string(
        template,
        channel, raw, F.coalesce(time_ms, F.lit(0).cast("bigint")), source, title, user_name,
        flag_text, F.coalesce(diff_bytes, F.lit(0)), diff_url, summary, flags_text,
    )
