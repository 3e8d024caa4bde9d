"""Feed jobs against the plain-Python statement of the rules, on the table with odd rows."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from editstream.plans import delimited, feed
from tests import brute
from tests.compare import assert_same_rows, spark_pandas


@pytest.fixture(scope="module")
def rows(odd_dir):
    return brute.feed_rows(odd_dir)


def frame(records, columns):
    return pd.DataFrame.from_records(records, columns=columns)


def test_message_text(spark, odd_dir, rows):
    expected = frame([(r["partition"], r["offset"], brute.micros(r["timestamp"]), r["text"]) for r in rows],
                     ["partition", "offset", "timestamp", "text"])
    actual = spark_pandas(feed.message_text(spark, odd_dir))
    actual["timestamp"] = actual["timestamp"].map(lambda t: t.value // 1000)
    assert_same_rows(actual, expected)


def test_json_envelopes(spark, odd_dir, rows):
    expected = frame(
        [(r["partition"], r["offset"], r["env"][0], *r["env"][1:5]) for r in rows],
        ["partition", "offset", "status", "channel", "raw", "time_ms", "source"],
    )
    assert_same_rows(spark_pandas(feed.json_envelopes(spark, odd_dir)), expected)


def test_status_counts_cover_every_message(spark, odd_dir, rows):
    expected = frame(sorted(Counter(r["env"][0] for r in rows).items()), ["status", "messages"])
    assert_same_rows(spark_pandas(feed.feed_status_counts(spark, odd_dir)), expected)
    assert expected["messages"].sum() == len(rows)


def test_edit_fields(spark, odd_dir, rows):
    expected = []
    for r in rows:
        status, channel, raw, time_ms, source, _, g = r["env"]
        if status == "ok":
            expected.append((r["partition"], r["offset"], channel, time_ms, source, g[0], g[1], g[2], g[3], int(g[4]), g[5]))
    cols = ["partition", "offset", "channel", "time_ms", "source", "title", "flag_text", "diff_url", "user_name",
            "diff_bytes", "summary"]
    assert_same_rows(spark_pandas(feed.edit_fields(spark, odd_dir)), frame(expected, cols))


@pytest.mark.parametrize("talk_from", ["flag_text", "title"])
def test_edit_flags(spark, odd_dir, rows, talk_from):
    expected = [
        (r["partition"], r["offset"], *brute.flags(r["env"][6][0], r["env"][6][1], talk_from))
        for r in rows if r["env"][0] == "ok"
    ]
    cols = ["partition", "offset", "is_minor", "is_new", "is_unpatrolled", "is_bot_edit", "is_special", "is_talk"]
    job = feed.edit_flags if talk_from == "flag_text" else feed.edit_flags_talk_by_title
    assert_same_rows(spark_pandas(job(spark, odd_dir)), frame(expected, cols))


def test_structured_edit_feed(spark, odd_dir, rows):
    def text(v):
        return "null" if v is None else v

    expected = []
    for r in rows:
        status, channel, raw, time_ms, source, _, g = r["env"]
        if status != "ok":
            continue
        f = brute.flags(g[0], g[1])
        flags_text = "Flags{isMinor=%s, isNew=%s, isUnpatrolled=%s, isBotEdit=%s, isSpecial=%s, isTalk=%s}" % tuple(
            str(x).lower() for x in f
        )
        line = (
            f"Edit{{channel='{text(channel)}', raw='{raw}', time={time_ms}, source='{text(source)}', title='{g[0]}', "
            f"user='{g[3]}', unparsedFlags='{g[1]}', diffBytes={int(g[4])}, diffUrl='{g[2]}', summary='{g[5]}', "
            f"flags={flags_text}}}"
        )
        expected.append((r["partition"], r["offset"], line))
    assert_same_rows(spark_pandas(feed.structured_edit_feed(spark, odd_dir)), frame(expected, ["partition", "offset", "line"]))


def test_unknown_envelope_keys(spark, odd_dir, rows):
    counts = Counter(k for r in rows if r["env"][5] for k in set(r["env"][5]))
    expected = frame(sorted(counts.items()), ["key_name", "messages"])
    assert_same_rows(spark_pandas(feed.unknown_envelope_keys(spark, odd_dir)), expected)


def test_feed_quarantine(spark, odd_dir, rows):
    errors = {"bad_json", "unknown_field", "missing_raw", "bad_size"}
    expected = frame(
        [(r["partition"], r["offset"], brute.micros(r["timestamp"]), r["env"][0], r["text"]) for r in rows if r["env"][0] in errors],
        ["partition", "offset", "timestamp", "status", "text"],
    )
    actual = spark_pandas(feed.feed_quarantine(spark, odd_dir))
    actual["timestamp"] = actual["timestamp"].map(lambda t: t.value // 1000)
    assert_same_rows(actual, expected)


def test_strict_feed_fails_naming_the_status(spark, odd_dir):
    with pytest.raises(Exception) as info:
        feed.strict_edit_feed(spark, odd_dir).collect()
    assert any(s in str(info.value) for s in ("bad_json", "unknown_field", "missing_raw", "bad_size"))


def _edits(rows):
    return [
        (brute.micros(r["timestamp"]), r["partition"], r["offset"], r["env"][6][3], r["env"][1])
        for r in rows if r["env"][0] == "ok"
    ]


def _flagship_frame(records):
    out = frame(records, ["window_start", "user_name", "channel", "edits", "running_total", "line"])
    return out


def _with_micros(pdf):
    pdf["window_start"] = pdf["window_start"].map(lambda t: t.value // 1000)
    return pdf


def test_edit_running_total(spark, odd_dir, rows):
    expected = _flagship_frame(brute.window_totals(_edits(rows)))
    actual = _with_micros(spark_pandas(feed.edit_running_total(spark, odd_dir)))
    assert_same_rows(actual, expected)
    assert actual["running_total"].max() == sum(1 for r in rows if r["env"][0] == "ok")


def test_burst_running_total(spark, odd_dir, rows):
    expected = _flagship_frame(brute.window_totals(_edits(rows), threshold=2))
    assert_same_rows(_with_micros(spark_pandas(feed.burst_running_total(spark, odd_dir))), expected)


def test_total_since_restart_equals_flagship_when_restart_is_late(spark, odd_dir, rows):
    expected = _flagship_frame(brute.window_totals(_edits(rows)))
    actual = feed.edit_total_since_restart(spark, odd_dir, restart_at="2100-01-01 00:00:00")
    assert_same_rows(_with_micros(spark_pandas(actual)), expected)


def test_total_since_restart_starts_again(spark, odd_dir, rows):
    full = brute.window_totals(_edits(rows))
    restart = full[len(full) // 2][0]
    restart_ts = pd.Timestamp(restart, unit="us").strftime("%Y-%m-%d %H:%M:%S")
    before = [r for r in full if r[0] < restart]
    after = brute.window_totals([e for e in _edits(rows) if e[0] - e[0] % 5_000_000 >= restart])
    expected = _flagship_frame(before + after)
    actual = feed.edit_total_since_restart(spark, odd_dir, restart_at=restart_ts)
    assert_same_rows(_with_micros(spark_pandas(actual)), expected)


def test_delimited_edits_and_outcomes(spark, odd_dir):
    messages = brute.distinct_messages(f"{odd_dir}/line_messages.parquet")
    kept, outcomes = [], Counter()
    for m in messages:
        text = brute.decode(m["value"])
        if text is None:
            outcomes["null_value"] += 1
            continue
        pair = brute.java_split_two(text)
        if pair is None:
            outcomes["wrong_field_count"] += 1
        else:
            outcomes["kept"] += 1
            kept.append((m["partition"], m["offset"], *pair))
    assert_same_rows(
        spark_pandas(delimited.delimited_edits(spark, odd_dir)),
        frame(kept, ["partition", "offset", "channel", "user_name"]),
    )
    assert_same_rows(
        spark_pandas(delimited.delimited_feed_status_counts(spark, odd_dir)),
        frame(sorted(outcomes.items()), ["outcome", "messages"]),
    )


def test_topic_echo_keeps_every_row(spark, odd_dir):
    table = __import__("pyarrow.parquet", fromlist=["x"]).read_table(f"{odd_dir}/line_messages.parquet").to_pylist()
    prefix = "Kafka and Flink say: "
    expected = frame(
        [(r["partition"], r["offset"], prefix + (brute.decode(r["value"]) if r["value"] is not None else "null")) for r in table],
        ["partition", "offset", "line"],
    )
    assert_same_rows(spark_pandas(delimited.topic_echo(spark, odd_dir)), expected)
    literal = spark_pandas(delimited.topic_echo(spark, odd_dir, interpolate=False))
    assert set(literal["line"]) == {"Kafka and Flink say: $s"} and len(literal) == len(table)


def test_strict_json_edge_cases(spark):
    from pyspark.sql import functions as F

    from editstream.operators.structure import parse_feed

    line = "[[Oak]] M http://x/1 * Ann * (+12) typo"
    # Made-up message values: glued objects, trailing text, a comma-separated
    # pair, single quotes, NaN, a raw control character and duplicate keys.
    cases = {
        f'{{"raw":"{line}"}}': "ok",
        f'  {{"raw":"{line}"}}\n': "ok",
        f'{{"raw":"{line}"}}{{"b":1}}': "bad_json",
        f'{{"raw":"{line}"}} x': "bad_json",
        f'{{"raw":"{line}"}}]}}': "bad_json",
        f'{{"raw":"{line}"}}}}': "bad_json",
        f'{{"raw":"{line}"}}]junk[{{"a":1}}': "bad_json",
        f'{{"raw":"{line}"}},{{"raw":"{line}"}}': "bad_json",
        f"{{'raw':'{line}'}}": "bad_json",
        f'{{"raw":"{line}","time":NaN}}': "bad_json",
        '{"raw":"a\tb"}': "bad_json",
        f'{{"raw":"{line}","time":"12"}}': "ok",
        '{"channel":"#en"}': "missing_raw",
        f'{{"raw":"{line}","extra":1}}': "unknown_field",
        '{"raw":"hello"}': "not_edit",
        "null": "bad_json",
        "[]": "bad_json",
        "": "bad_json",
    }
    rows = [("edits-raw", 0, i, None, 0, None, text.encode("utf-8")) for i, text in enumerate(cases)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                     "timestamp_type int, key binary, value binary")
    got = {r["offset"]: r["status"] for r in parse_feed(df).select("offset", "status").collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    times = parse_feed(df).where(F.col("offset") == 11).select("time_ms").first()
    assert times["time_ms"] == 12


def test_user_window_counts_and_bursts(spark, odd_dir, rows):
    groups = {}
    for e in _edits(rows):
        groups.setdefault((e[0] - e[0] % 5_000_000, e[3]), []).append(e)
    expected = [(w, w + 5_000_000, u, min(es, key=lambda e: (e[0], e[1], e[2]))[4], len(es)) for (w, u), es in groups.items()]
    cols = ["window_start", "window_end", "user_name", "channel", "edits"]
    actual = spark_pandas(feed.user_window_counts(spark, odd_dir))
    for c in ("window_start", "window_end"):
        actual[c] = actual[c].map(lambda t: t.value // 1000)
    assert_same_rows(actual, frame(expected, cols))
    assert actual["edits"].sum() == len(_edits(rows))
    bursts = spark_pandas(feed.window_bursts(spark, odd_dir))
    for c in ("window_start", "window_end"):
        bursts[c] = bursts[c].map(lambda t: t.value // 1000)
    assert_same_rows(bursts, frame([r for r in expected if r[4] > 2], cols))
