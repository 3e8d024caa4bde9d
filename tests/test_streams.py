"""Streams equal their batch jobs, also after a stop and restart on the checkpoint."""

from __future__ import annotations

import datetime
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from editstream.operators.structure import parse_feed
from editstream.plans import delimited, feed, streams, tables
from editstream.sources.topic import TOPIC_SCHEMA, read_topic_stream
from editstream.streaming.batch_state import read_committed
from editstream.streaming.jobs import (
    StreamPaths,
    edit_clock,
    punctual_counts,
    start_edit_running_total,
    start_lines,
    start_message_counter,
    start_status_counts,
    start_window_counts,
    status_totals,
)
from editstream.streaming.replay import replay_stream_path, write_topic_replay
from editstream.streaming.sinks import TopicSink


def ordered(pdf):
    return pdf.sort_values(["window_start", "user_name"]).reset_index(drop=True)


@pytest.fixture(scope="module")
def flagship(spark, tiny_dir):
    return ordered(feed.edit_running_total(spark, tiny_dir).toPandas())


def test_stream_equals_batch(spark, tiny_dir, flagship):
    streamed = ordered(streams.edit_running_total_stream(spark, tiny_dir, segments=3).toPandas())
    assert streamed.equals(flagship[streamed.columns])


@pytest.mark.parametrize("step", ["before_write", "after_output", "after_total"])
def test_stream_after_restart_equals_clean_run(spark, tiny_dir, flagship, step):
    streamed = ordered(streams.edit_total_after_restart(spark, tiny_dir, stop_batch=2, stop_step=step, segments=3).toPandas())
    assert streamed.equals(flagship[streamed.columns])
    assert streamed["running_total"].is_monotonic_increasing


def test_burst_stream_equals_batch(spark, tiny_dir):
    batch = ordered(feed.burst_running_total(spark, tiny_dir).toPandas())
    streamed = ordered(streams.burst_running_total_stream(spark, tiny_dir, segments=3).toPandas())
    assert streamed.equals(batch[streamed.columns])


def test_message_counter_numbers_each_message_once(spark, tiny_dir):
    distinct = feed.feed_dedup(spark, tiny_dir).count()
    for job in (streams.message_counter_stream, streams.message_count_after_restart):
        counts = job(spark, tiny_dir, segments=3).toPandas()
        assert sorted(counts["count_n"]) == list(range(1, distinct + 1))
        assert all(line == f"Count: {n}" for n, line in zip(counts["count_n"], counts["line"]))


def test_status_count_stream_equals_batch(spark, tiny_dir):
    batch = feed.feed_status_counts(spark, tiny_dir).toPandas().sort_values("status").reset_index(drop=True)
    streamed = streams.feed_status_counts_stream(spark, tiny_dir, segments=3).toPandas().sort_values("status").reset_index(drop=True)
    assert streamed.equals(batch[streamed.columns])


def test_fan_out_gives_both_sinks_the_same_lines(spark, tiny_dir, flagship):
    out = streams.stream_fan_out(spark, tiny_dir, segments=3).toPandas()
    for sink in ("console", "topic"):
        lines = ordered(out[out["sink"] == sink])["line"].tolist()
        assert lines == flagship["line"].tolist()


KILLED_RUN = """
import sys
from editstream.session import build_session
from editstream.sources.topic import read_topic_stream
from editstream.streaming.jobs import StreamPaths, start_edit_running_total
from editstream.streaming.sinks import ConsoleSink

replay, checkpoint, output, checkpoint_dir = sys.argv[1:5]
spark = build_session("local[4]", shuffle_partitions=8)
spark.sparkContext.setCheckpointDir(checkpoint_dir)
source = read_topic_stream(spark, replay, max_files_per_trigger=1)
start_edit_running_total(source, StreamPaths(checkpoint, output), console=ConsoleSink(enabled=False)).awaitTermination()
"""


def test_stream_survives_a_killed_process(spark, sf001_dir, tmp_path):
    import os
    import signal
    import subprocess
    import sys
    import time

    from editstream.plans.tables import feed_messages
    from editstream.sources.topic import read_topic_stream
    from editstream.streaming.batch_state import read_committed
    from editstream.streaming.jobs import StreamPaths, start_edit_running_total
    from editstream.streaming.replay import replay_stream_path, write_topic_replay
    from editstream.streaming.sinks import ConsoleSink

    write_topic_replay(feed_messages(spark, sf001_dir), str(tmp_path / "replay"), segments=8)
    paths = StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "output"))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")]))
    child = subprocess.Popen(
        [sys.executable, "-c", KILLED_RUN, replay_stream_path(str(tmp_path / "replay")), paths.checkpoint,
         paths.output, str(tmp_path / "ckpt")],
        env=env, stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL,
    )
    deadline = time.time() + 240
    while time.time() < deadline and len(paths.totals.saved_batches(spark)) < 2 and child.poll() is None:
        time.sleep(0.5)
    child.send_signal(signal.SIGKILL)
    child.wait()
    assert len(paths.totals.saved_batches(spark)) >= 2

    source = read_topic_stream(spark, replay_stream_path(str(tmp_path / "replay")), max_files_per_trigger=1)
    start_edit_running_total(source, paths, console=ConsoleSink(enabled=False)).awaitTermination()
    streamed = ordered(read_committed(spark, paths.output, paths.totals).drop("batch_id").toPandas())
    batch = ordered(feed.edit_running_total(spark, sf001_dir).toPandas())
    assert streamed.equals(batch[streamed.columns])


def test_unsaved_stream_total_starts_again_after_restart(spark, tiny_dir, tmp_path):
    from editstream.plans.tables import feed_messages
    from editstream.sources.topic import read_topic_stream
    from editstream.streaming.batch_state import read_committed
    from editstream.streaming.jobs import FailurePlan, StreamPaths, start_edit_running_total
    from editstream.streaming.replay import replay_stream_path, write_topic_replay
    from editstream.streaming.sinks import ConsoleSink

    write_topic_replay(feed_messages(spark, tiny_dir), str(tmp_path / "replay"), segments=4)
    paths = StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "output"))

    def run(failure):
        source = read_topic_stream(spark, replay_stream_path(str(tmp_path / "replay")), max_files_per_trigger=1)
        return start_edit_running_total(source, paths, console=ConsoleSink(enabled=False), failure=failure, durable=False)

    with pytest.raises(Exception):
        run(FailurePlan(3, "before_write")).awaitTermination()
    run(None).awaitTermination()
    out = read_committed(spark, paths.output, paths.totals).toPandas()
    before = ordered(out[out["batch_id"] < 3])
    after = ordered(out[out["batch_id"] >= 3])
    assert len(before) and len(after)
    assert after["running_total"].iloc[0] == after["edits"].iloc[0]
    flagship = ordered(feed.edit_running_total(spark, tiny_dir).toPandas())
    assert len(before) + len(after) == len(flagship)
    assert after["running_total"].max() < flagship["running_total"].max()


def made_up_messages(spark, minutes):
    """One edit per entry, made up for the tests, ``minutes`` after noon; offsets follow the list."""
    start = datetime.datetime(2024, 5, 1, 12, tzinfo=datetime.UTC)
    rows = [
        ("t", 0, i, start + datetime.timedelta(minutes=m), 0, None, f'{{"raw":"[[P]] M u * user{i} * (+1) s"}}'.encode())
        for i, m in enumerate(minutes)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_replay_gives_each_core_as_many_files_and_keeps_every_message(spark, tmp_path):
    messages = made_up_messages(spark, [i / 60 for i in range(600)])
    cores = spark.sparkContext.defaultParallelism
    files = write_topic_replay(messages, str(tmp_path), segments=2, heartbeat_after=None, rows_per_file=300 // (2 * cores + 1))
    assert files > cores and files % cores == 0
    written = spark.read.parquet(replay_stream_path(str(tmp_path)))
    assert len(written.inputFiles()) == 2 * files
    assert written.exceptAll(messages.select(written.columns)).isEmpty() and written.count() == 600


def replayed(spark, messages, tmp_path, **options):
    files = write_topic_replay(messages, str(tmp_path / "replay"), **options)
    return read_topic_stream(spark, replay_stream_path(str(tmp_path / "replay")), max_files_per_trigger=files)


def test_counters_keep_very_late_messages_and_drop_repeats(spark, tmp_path):
    minutes = [0, 50, 100, 101, 102, 103, 104, 105, 1, 106]
    messages = made_up_messages(spark, minutes)
    source = replayed(spark, messages.union(messages.where("offset > 5")), tmp_path, segments=5)
    paths = StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "output"))
    start_message_counter(source, paths).awaitTermination()
    assert sorted(r.count_n for r in read_committed(spark, paths.output, paths.totals).collect()) == list(range(1, 11))
    paths = StreamPaths(str(tmp_path / "checkpoint2"), str(tmp_path / "output2"))
    start_status_counts(source, paths, quarantine=str(tmp_path / "errors")).awaitTermination()
    assert [tuple(r) for r in status_totals(spark, paths.output).collect()] == [("ok", 10)]


def test_long_allowance_closes_the_last_windows(spark, tiny_dir):
    batch = feed.user_window_counts(spark, tiny_dir).toPandas()
    streamed = streams.user_window_counts_stream(spark, tiny_dir, lateness="2 hours", segments=3).toPandas()
    assert ordered(streamed).equals(ordered(batch)[streamed.columns])


def test_short_allowance_drops_late_rows_and_lists_them(spark, tmp_path):
    # The edit of minute 0 comes two batches after the one of minute 60.
    source = replayed(spark, made_up_messages(spark, [50, 60, 61, 62, 0, 63]), tmp_path, segments=6)
    paths, late = StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "output")), str(tmp_path / "late")
    start_window_counts(source, paths, late=late, lateness="10 seconds").awaitTermination()
    assert sorted(r.user_name for r in punctual_counts(spark, paths.output).collect()) == ["user0", "user1", "user2", "user3", "user5"]
    assert [(r.user_name, r.lateness_ms) for r in spark.read.parquet(late).collect()] == [("user4", 62 * 60_000)]


def test_late_edits_and_counted_edits_make_up_the_feed(spark, tiny_dir):
    edits = feed.edit_fields(spark, tiny_dir).select("partition", "offset", "user_name").toPandas()
    messages = tables.feed_messages(spark, tiny_dir).select("partition", "offset", "timestamp").distinct().toPandas()
    messages = messages.sort_values(["partition", "offset"])
    messages["seen"] = messages.groupby("partition")["timestamp"].transform(lambda t: t.cummax().shift())
    messages["window_start"] = messages["timestamp"].dt.floor("5s")
    rows = edits.merge(messages, on=["partition", "offset"])
    rows = rows[rows["seen"] >= rows["window_start"] + pd.Timedelta("10s")]
    expected = sorted((r.partition, r.offset, r.user_name, (r.seen - r.timestamp) // pd.Timedelta("1ms")) for r in rows.itertuples())
    late = streams.late_rows_report(spark, tiny_dir)
    assert sorted((r.partition, r.offset, r.user_name, r.lateness_ms) for r in late.collect()) == expected != []
    counted = streams.user_window_counts_stream(spark, tiny_dir).agg({"edits": "sum"}).first()[0]
    assert counted + len(expected) == len(edits)


def test_other_feeds_as_streams_equal_their_batches(spark, tiny_dir):
    for batch, stream, keys in (
        (delimited.delimited_running_total, streams.delimited_running_total_stream, ["window_start", "user_name"]),
        (feed.structured_edit_feed, streams.structured_edit_feed_stream, ["partition", "offset"]),
        (delimited.topic_echo, streams.topic_echo_stream, ["partition", "offset"]),
    ):
        expected, found = (job(spark, tiny_dir).toPandas().sort_values(keys).reset_index(drop=True) for job in (batch, lambda *a, s=stream: s(*a, segments=3)))
        assert found.equals(expected[found.columns]), stream.__name__


def test_replay_gives_every_core_files_to_read(spark, tmp_path):
    messages = spark.range(120_000).selectExpr("'t' topic", "0 partition", "id offset", "timestamp_seconds(id) timestamp", "0 timestamp_type", "binary(null) key", "binary(null) value")
    files = write_topic_replay(messages, str(tmp_path / "replay"), segments=2, heartbeat_after=None)
    written = spark.read.parquet(replay_stream_path(str(tmp_path / "replay")))
    assert files == 2 and len(written.inputFiles()) == 4 and written.count() == 120_000


def test_live_lines_parse_each_message_once(spark, tmp_path):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def status(offset):
        parsed.add(1)
        return "ok" if offset % 2 else "not_edit"

    def to_lines(rows):
        return rows.where("status = 'ok'").select("partition", "offset", F.concat("status", F.lit("!")).alias("line"))

    paths = StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "lines"))
    source = replayed(spark, made_up_messages(spark, range(10)), tmp_path, segments=2, heartbeat_after=None)
    start_lines(source, paths, to_lines, parse=lambda rows: rows.select("partition", "offset", status("offset").alias("status"))).awaitTermination()
    assert sorted((r.offset, r.line) for r in spark.read.parquet(paths.output).collect()) == [(i, "ok!") for i in range(1, 10, 2)]
    assert parsed.value == 10


def test_edit_time_stream_equals_a_batch_on_that_clock(spark, tiny_dir):
    found = ordered(streams.edit_running_total_edit_time_stream(spark, tiny_dir, segments=3).toPandas())
    edits = parse_feed(tables.feed_messages(spark, tiny_dir)).where("status = 'ok'").withColumn("clock", edit_clock())
    edits = edits.select("partition", "offset", "clock", "channel", "user_name").distinct().toPandas().sort_values(["clock", "partition", "offset"])
    windows = edits.assign(window_start=edits["clock"].dt.floor("5s")).groupby(["window_start", "user_name"])
    expected = ordered(windows.agg(channel=("channel", lambda c: c.iloc[0]), edits=("offset", "size")).reset_index())
    expected["running_total"] = expected["edits"].cumsum()
    assert found[expected.columns].equals(expected)


def test_published_lines_rise(spark, tmp_path):
    source = replayed(spark, made_up_messages(spark, [0, 1, 2, 3, 4, 5, 6, 7]), tmp_path, segments=2)
    topic = TopicSink(str(tmp_path / "topic"))
    paths = StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "output"))
    start_edit_running_total(source, paths, topic=topic).awaitTermination()
    lines = []
    for folder in sorted((tmp_path / "topic").iterdir(), key=lambda p: int(p.name.split("=")[1])):
        for part in sorted(folder.glob("part-*")):
            lines += [r.value.decode() for r in spark.read.parquet(str(part)).collect()]
    assert lines == [f"Count: {n}" for n in range(1, 9)]


def late_by_walk(minutes):
    """The edits behind their partition by more than window and allowance, one message after another."""
    late, seen = [], None
    for i, minute in enumerate(minutes):
        if seen is not None and seen * 60 >= minute * 60 // 5 * 5 + 5 + 5:
            late.append((f"user{i}", int((seen - minute) * 60_000)))
        seen = minute if seen is None else max(seen, minute)
    return late


@pytest.mark.parametrize("count", [0, 1, 40])
def test_late_rows_of_small_topics_equal_a_walk(spark, tmp_path, count):
    minutes = [i * 7 % 40 for i in range(count)]
    source = replayed(spark, made_up_messages(spark, minutes), tmp_path, heartbeat_after=None)
    paths, late = StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "output")), str(tmp_path / "late")
    start_window_counts(source, paths, late=late).awaitTermination()
    found = sorted((r.user_name, r.lateness_ms) for r in spark.read.parquet(late).collect())
    assert found == sorted(late_by_walk(minutes))
    assert sum(r.edits for r in punctual_counts(spark, paths.output).collect()) == count - len(found)


def test_streams_accept_an_empty_topic(spark, tmp_path):
    for table in ("feed_messages", "line_messages"):
        made_up_messages(spark, []).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in (streams.edit_running_total_stream, streams.message_counter_stream, streams.topic_echo_stream, streams.topic_rewind_ledger):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_arrival_stream_equals_a_walk(spark, tiny_dir):
    edits = feed.edit_fields(spark, tiny_dir).select("partition", "offset", "user_name").toPandas()
    messages = tables.feed_messages(spark, tiny_dir).select("partition", "offset", "timestamp").distinct().toPandas().sort_values(["partition", "offset"])
    messages["window_start"] = messages.groupby("partition")["timestamp"].cummax().dt.floor("5s")
    expected = ordered(edits.merge(messages, on=["partition", "offset"]).groupby(["window_start", "user_name"]).size().rename("edits").reset_index())
    expected["running_total"] = expected["edits"].cumsum()
    found = ordered(streams.edit_running_total_arrival_stream(spark, tiny_dir, segments=3).toPandas())
    assert found[expected.columns].equals(expected)


def test_total_goes_on_with_other_state_partitions(spark, tiny_dir, flagship):
    moved = ordered(streams.edit_total_after_repartition(spark, tiny_dir, stop_batch=2, segments=3).toPandas())
    assert moved.equals(flagship[moved.columns])


def test_rewound_topic_counts_once(spark, odd_dir):
    rows = tables.feed_messages(spark, odd_dir).groupBy("topic", "partition", "offset").count().toPandas().sort_values(["partition", "offset"])
    run = (rows["offset"].diff() != 1) | (rows["partition"].diff() != 0)
    expected = [(g["partition"].iloc[0], g["offset"].iloc[0], g["offset"].iloc[-1], len(g), 2 * g["count"].sum() - len(g)) for _, g in rows.groupby(run.cumsum())]
    assert sorted(tuple(r)[1:] for r in streams.topic_rewind_ledger(spark, odd_dir).collect()) == sorted(expected)
