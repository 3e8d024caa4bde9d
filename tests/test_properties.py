"""Properties of the feed parse on generated messages (hypothesis)."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from editstream.operators.structure import parse_feed

# Field text without the grammar's delimiters or line breaks, so an assembled
# line has exactly one reading.
PLAIN = st.text(
    alphabet=st.characters(blacklist_characters="[]*()\n\r\x85  \x0b\x0c\t ", blacklist_categories=("Cs",)),
    min_size=1,
    max_size=12,
)
SUMMARY = st.text(
    alphabet=st.characters(blacklist_characters="*])\n\r\x85  ", blacklist_categories=("Cs",)),
    max_size=300,
)
EDIT = st.tuples(PLAIN, st.sampled_from(["", "M", "N", "!N", "MB", "B"]), PLAIN, PLAIN,
                 st.integers(min_value=-(2**31), max_value=2**31 - 1), SUMMARY)
NOISE = st.one_of(st.text(max_size=40), st.sampled_from(["null", "[]", "", "{'raw':'x'}", '{"raw":', '{"channel":"#en"}']))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edits=st.lists(EDIT, min_size=1, max_size=30), noise=st.lists(NOISE, max_size=10))
def test_assembled_lines_come_back_whole(spark, edits, noise):
    values = []
    for title, flags, url, user, size, summary in edits:
        sign = "+" if size >= 0 else ""
        raw = f"[[{title}]] {flags} {url} * {user} * ({sign}{size}) {summary}"
        values.append(json.dumps({"channel": "#en", "raw": raw, "time": 1, "source": "s"}))
    values += noise
    rows = [("t", 0, i, None, 0, None, v.encode("utf-8")) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                     "timestamp_type int, key binary, value binary")
    parsed = {r["offset"]: r for r in parse_feed(df).collect()}
    assert len(parsed) == len(values)
    for i, (title, flags, url, user, size, summary) in enumerate(edits):
        r = parsed[i]
        assert r["status"] == "ok"
        assert (r["title"], r["flag_text"], r["diff_url"], r["user_name"], r["diff_bytes"], r["summary"]) == (
            title, flags, url, user, size, summary)
    for i in range(len(edits), len(values)):
        assert parsed[i]["status"] != "ok"
