"""Edit flags derived from the flag text and the title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def edit_flags(flag_text: Column, title: Column, talk_from: str = "flag_text") -> Column:
    """The six edit flags as a struct.

    Minor, new, unpatrolled and bot test the flag text for ``M``, ``N``, ``!``
    and ``B``; special tests whether the title starts with ``Special:``. Talk
    tests whether the *flag text* starts with ``Talk:`` by default, for
    compatibility with existing outputs; ``talk_from="title"`` tests the title
    instead, which is what the flag means. All tests are case-sensitive and on
    the exact text.
    """
    if talk_from not in ("flag_text", "title"):
        raise ValueError("talk_from must be 'flag_text' or 'title'")
    talk_source = flag_text if talk_from == "flag_text" else title

    def test(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return F.struct(
        test(flag_text.contains("M")).alias("is_minor"),
        test(flag_text.contains("N")).alias("is_new"),
        test(flag_text.contains("!")).alias("is_unpatrolled"),
        test(flag_text.contains("B")).alias("is_bot_edit"),
        test(title.startswith("Special:")).alias("is_special"),
        test(talk_source.startswith("Talk:")).alias("is_talk"),
    )
