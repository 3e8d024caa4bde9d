"""Plain-Python statements of the feed rules, row by row, for small tables.

These re-state the rules independently of Spark: JSON through the standard
library's strict parser, the edit line through Python's ``re`` with Java's
meaning of ``.``, ``\\s`` and ``\\d`` spelled out, and Java's ``split``.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

KNOWN = {"channel", "raw", "time", "source", "title", "user", "unparsedFlags", "diffBytes", "diffUrl", "summary", "flags"}

_DOT = r"[^\n\r\u0085  ]"
_WS = r"[ \t\n\x0b\f\r]"
JAVA_EDIT_LINE = re.compile(
    rf"\[\[({_DOT}*)\]\]{_WS}({_DOT}*){_WS}({_DOT}*){_WS}\*{_WS}({_DOT}*){_WS}\*{_WS}\(\+?({_DOT}[0-9]*)\){_WS}({_DOT}*)"
)


def decode(value):
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def _reject_constant(name):
    raise ValueError(name)


def strict_object(text):
    """The parsed dict and its keys, or None when the text is not one strict JSON object."""
    if text is None:
        return None
    keys = []

    def hook(pairs):
        keys.append([k for k, _ in pairs])
        return dict(pairs)

    try:
        obj = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=hook)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return obj, keys[-1]


def envelope(text):
    """(status, channel, raw, time_ms, source, unknown keys, groups)."""
    parsed = strict_object(text)
    if parsed is None:
        return ("bad_json", None, None, None, None, None, None)
    obj, keys = parsed
    raw, channel, source, time = obj.get("raw"), obj.get("channel"), obj.get("source"), obj.get("time")
    if isinstance(time, bool) or time is None:
        time_ms = 0
    elif isinstance(time, int):
        time_ms = time
    elif isinstance(time, str) and re.fullmatch(r"[+-]?[0-9]+", time.strip()):
        time_ms = int(time.strip())
    else:
        time_ms = 0
    unknown = sorted({k for k in keys if k not in KNOWN})
    base = (channel, raw, time_ms, source, unknown)
    if unknown:
        return ("unknown_field", *base, None)
    if raw is None:
        return ("missing_raw", *base, None)
    m = JAVA_EDIT_LINE.search(raw)
    if m is None:
        return ("not_edit", *base, None)
    size = m.group(5)
    if not re.fullmatch(r"[+-]?[0-9]+", size) or not -(2**31) <= int(size) < 2**31:
        return ("bad_size", *base, None)
    return ("ok", *base, m.groups())


def flags(title, flag_text, talk_from="flag_text"):
    talk = (flag_text if talk_from == "flag_text" else title).startswith("Talk:")
    return ("M" in flag_text, "N" in flag_text, "!" in flag_text, "B" in flag_text, title.startswith("Special:"), talk)


def java_split_two(text):
    """(channel, user) when Java's split on ',' gives exactly two fields, else None."""
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if text == "":
        parts = [""]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def distinct_messages(path):
    """One dict per distinct (topic, partition, offset) of a captured topic."""
    table = pq.read_table(path).to_pylist()
    seen = {}
    for row in table:
        seen.setdefault((row["topic"], row["partition"], row["offset"]), row)
    return list(seen.values())


def feed_rows(tables_dir):
    """Distinct feed messages with their envelope results."""
    out = []
    for m in distinct_messages(f"{tables_dir}/feed_messages.parquet"):
        text = decode(m["value"])
        out.append({**m, "text": text, "env": envelope(text)})
    return out


def micros(ts):
    """Microseconds since the epoch of a timezone-aware datetime."""
    import datetime as dt

    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def window_totals(edits, threshold=None):
    """Flagship rows from edits given as (ts_micros, partition, offset, user, channel)."""
    groups = defaultdict(list)
    for e in edits:
        groups[(e[0] - e[0] % 5_000_000, e[3])].append(e)
    rows = []
    for (start, user), es in groups.items():
        first = min(es, key=lambda e: (e[0], e[1], e[2]))
        rows.append((start, user, first[4], len(es)))
    if threshold is not None:
        rows = [r for r in rows if r[3] > threshold]
    rows.sort(key=lambda r: (r[0], r[1].encode("utf-8")))
    total, out = 0, []
    for start, user, channel, n in rows:
        total += n
        out.append((start, user, channel, n, total, f"Count: {total}"))
    return out
