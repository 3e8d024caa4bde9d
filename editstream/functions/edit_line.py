"""The edit line grammar: ``[[title]] flags url * user * (+bytes) summary``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The edit line pattern, searched (not anchored) with Java regex semantics:
# groups are title, flag text, diff url, user, size and summary.
EDIT_LINE_PATTERN = r"\[\[(.*)\]\]\s(.*)\s(.*)\s\*\s(.*)\s\*\s\(\+?(.\d*)\)\s(.*)"

# A size that fits: an optional sign and ASCII digits, nothing else.
SIZE_PATTERN = r"^[+-]?[0-9]+$"

# Separator for the one-pass extraction: a noncharacter that edit text almost
# never holds. Lines that do hold it take the group-by-group path instead.
_SEP = "\uffff"
# Anchored form of the search: a lazy prefix tries start positions from the
# left exactly as a search does, and the tail swallows the rest, so the whole
# line is replaced by its six groups in one regex pass.
_WHOLE_LINE = r"^[\s\S]*?" + EDIT_LINE_PATTERN + r"[\s\S]*"
_GROUPS = _SEP + _SEP.join(f"${i}" for i in range(1, 7))

# The same grammar read from right to left, on the reversed line. Every part then
# ends at the first place it can, so the match never goes back over the text and
# takes time linear in its length. The groups, each reversed, are summary, size,
# a plus before the size, user, url, flags and title.
REVERSED_LINE = (
    r"^(?>(.*?)\s\)(\d*.)(\+?)\(\s\*\s)(?>(.*?)\s\*\s)(?>(.*?)\s)(?>(.*?)\s\]\])(.*)\[\[.*$"
)
_REVERSED_GROUPS = _SEP + _SEP.join(f"${i}" for i in range(1, 8))
_LINE_BREAKS = "\n\r\u0085\u2028\u2029"


def _by_group(raw: Column) -> Column:
    # One expression for all groups: written out six times, the code that Spark generates for
    # a whole parse grows beyond the size that the JVM compiles, and every row is interpreted.
    groups = F.transform(F.sequence(F.lit(1), F.lit(6)), lambda i: F.call_function("regexp_extract", raw, F.lit(EDIT_LINE_PATTERN), i))
    return F.when(raw.rlike(EDIT_LINE_PATTERN), groups)


def edit_line_groups(raw: Column) -> Column:
    """The six groups of an edit line as an array, or null when it is not one.

    Equal to ``regexp_extract(raw, EDIT_LINE_PATTERN, i)`` for i = 1..6. For
    per-row work on large tables use :func:`with_edit_line_groups`, which
    takes linear time.
    """
    replaced = F.regexp_replace(raw, _WHOLE_LINE, _GROUPS)
    one_pass = F.when(
        replaced.startswith(_SEP), F.split(F.substring(replaced, 2, 1 << 30), _SEP, -1)
    )
    return F.when(raw.contains(_SEP), _by_group(raw)).otherwise(one_pass)


def match_edit_line(df: DataFrame, raw: str = "raw") -> tuple[DataFrame, Column, list[Column]]:
    """``df`` with two helper columns, whether ``raw`` is an edit line, and the line's six groups.

    Lines are matched from right to left (see :data:`REVERSED_LINE`); the few with
    line breaks, which end a group, take the search from the left instead. Each step
    is its own projection, so every regex runs once. A group is turned round again only
    where it is used: select the ones a job needs, then drop ``_back`` and ``_searched``.
    """
    col = F.col(raw)
    # One search per character is much cheaper than a regex with all of them.
    odd = reduce(Column.__or__, [col.contains(c) for c in _SEP + _LINE_BREAKS])
    step = df.select("*", F.when(~odd, F.regexp_replace(F.reverse(col), REVERSED_LINE, _REVERSED_GROUPS)).alias("_rep"))
    step = step.select(
        *df.columns,
        F.when(F.col("_rep").startswith(_SEP), F.split("_rep", _SEP, -1)).alias("_back"),
        F.when(F.col("_rep").isNull() & col.isNotNull(), edit_line_groups(col)).alias("_searched"),
    )
    summary, size, plus, user, url, flags, title = (F.col("_back")[i] for i in range(1, 8))
    size = F.reverse(size)
    # The plus before a size isn't part of it, unless it is all there is.
    size = F.when((plus == "") & size.startswith("+") & (F.length(size) > 1), F.substring(size, 2, 1 << 30)).otherwise(size)
    matched = [F.reverse(title), F.reverse(flags), F.reverse(url), F.reverse(user), size, F.reverse(summary)]
    is_edit = F.col("_back").isNotNull() | F.col("_searched").isNotNull()
    return step, is_edit, [F.coalesce(F.col("_searched")[i], group) for i, group in enumerate(matched)]


def with_edit_line_groups(df: DataFrame, raw: str = "raw", out: str = "_g") -> DataFrame:
    """Add ``out``: the six groups of the edit line in ``raw`` (null when not an edit)."""
    step, is_edit, groups = match_edit_line(df, raw)
    return step.select(*df.columns, F.when(is_edit, F.array(*groups)).alias(out))


def size_value(size_text: Column) -> Column:
    """Group 5 as a signed 32-bit integer, null when it does not fit."""
    return F.when(size_text.rlike(SIZE_PATTERN), size_text.try_cast("int"))
