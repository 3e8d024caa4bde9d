"""Streaming jobs run over a replay of the captured topic.

Each job replays a captured topic as a file stream (offset order per
partition, one segment per micro-batch, a heartbeat at the end), runs the
checkpointed stream to the end of the input and returns what its durable
sink holds. The replay, checkpoint and output live in a fresh folder below
the shared checkpoint root.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from editstream.operators.offset_ranges import read_ranges
from editstream.operators.structure import classify_lines, parse_feed
from editstream.plans.delimited import echo_lines
from editstream.plans.feed import FIELD_COLUMNS, edit_lines
from editstream.plans.tables import feed_messages, line_messages
from editstream.session import work_dir
from editstream.sources.topic import read_topic_stream
from editstream.streaming.batch_state import read_committed
from editstream.streaming.jobs import (
    WINDOW_COLUMNS,
    FailurePlan,
    RunningTotalWriter,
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
from editstream.streaming.merging import merge_batches
from editstream.streaming.replay import replay_stream_path, with_ticks, write_topic_replay
from editstream.streaming.sinks import ConsoleSink, TopicSink


def _replay(
    spark: SparkSession, messages: DataFrame, job: str, segments: int = 6, lateness: str = "35 minutes"
) -> tuple[str, int]:
    folder = work_dir(spark, job)
    return folder, write_topic_replay(messages, f"{folder}/replay", segments=segments, heartbeat_after=lateness)


def _source(spark: SparkSession, folder: str, files: int) -> DataFrame:
    return read_topic_stream(spark, replay_stream_path(f"{folder}/replay"), max_files_per_trigger=files)


def _run_until_done(start, failure: FailurePlan | None) -> None:
    """Run a stream to the end of its input, restarting it after a drill's stop."""
    while True:
        query = start(failure)
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            if failure is None or not failure.fired:
                raise
            # The drill stopped the job; start again on the same checkpoint.
            failure = None


def run_until_settled(start, failure: FailurePlan | None = None) -> None:
    """Run a stream with ticks until the feed is silent and every window is closed, restarting it after a drill's stop."""
    while True:
        writer, query = start(failure)
        try:
            while not writer.settled.wait(0.2) and query.isActive:
                pass
            if not writer.settled.is_set():
                query.awaitTermination()  # raises what stopped it
            while query.isActive and query.status["isTriggerActive"]:
                time.sleep(0.05)  # let the batch at work finish
            query.stop()
            return
        except StreamingQueryException:
            if failure is None or not failure.fired:
                raise
            failure = None


def _flagship(
    spark, messages, job, *, failure=None, console_log=False, topic=False, segments=6, lateness="35 minutes", **options,
):
    folder, files = _replay(spark, messages, job, segments, lateness)
    paths = StreamPaths(f"{folder}/checkpoint", f"{folder}/output")
    console = ConsoleSink(enabled=True, log=f"{folder}/console" if console_log else None)
    topic_sink = TopicSink(f"{folder}/topic") if topic else None

    def start(plan):
        return start_edit_running_total(
            _source(spark, folder, files), paths, console=console, topic=topic_sink, failure=plan, lateness=lateness, **options
        )

    _run_until_done(start, failure)
    committed = read_committed(spark, paths.output, paths.totals)
    return folder, committed.select(*WINDOW_COLUMNS)


def edit_running_total_stream(spark: SparkSession, tables_dir: str, segments: int = 6) -> DataFrame:
    """The flagship job as a checkpointed stream; returns the committed folder output."""
    return _flagship(spark, feed_messages(spark, tables_dir), "edit-running-total-stream", topic=True, segments=segments)[1]


def edit_total_after_restart(
    spark: SparkSession, tables_dir: str, stop_batch: int = 2, stop_step: str = "after_output", segments: int = 6
) -> DataFrame:
    """Stop the flagship stream between writing a batch and saving its total, restart, finish."""
    failure = FailurePlan(stop_batch, stop_step)
    return _flagship(spark, feed_messages(spark, tables_dir), "edit-total-after-restart", failure=failure, topic=True, segments=segments)[1]


def burst_running_total_stream(spark: SparkSession, tables_dir: str, threshold: int = 2, segments: int = 6) -> DataFrame:
    """Running total of burst windows as a checkpointed stream, with one stop and restart."""
    failure = FailurePlan(min(3, segments - 1), "before_write")
    return _flagship(
        spark, feed_messages(spark, tables_dir), "burst-running-total-stream", threshold=threshold, failure=failure, topic=True,
        segments=segments,
    )[1]


def stream_fan_out(spark: SparkSession, tables_dir: str, segments: int = 6) -> DataFrame:
    """One running-total computation delivered to the console and to a topic folder."""
    folder, _ = _flagship(spark, feed_messages(spark, tables_dir), "stream-fan-out", console_log=True, topic=True, segments=segments)
    committed = StreamPaths(f"{folder}/checkpoint", f"{folder}/output").totals.committed(spark)
    console = spark.read.parquet(f"{folder}/console").join(committed, "batch_id", "left_semi").select(
        F.lit("console").alias("sink"), "window_start", "user_name", "line"
    )
    published = spark.read.parquet(f"{folder}/topic").join(committed, "batch_id", "left_semi")
    topic = (
        published.select(F.decode("value", "UTF-8").alias("line"), "batch_id")
        .join(
            spark.read.parquet(f"{folder}/output").select("line", "window_start", "user_name", "batch_id"),
            ["line", "batch_id"],
        )
        .select(F.lit("topic").alias("sink"), "window_start", "user_name", "line")
    )
    return console.unionByName(topic)


def _counter(spark, tables_dir, job, failure=None, segments=6):
    folder, files = _replay(spark, feed_messages(spark, tables_dir), job, segments)
    paths = StreamPaths(f"{folder}/checkpoint", f"{folder}/output")
    topic = TopicSink(f"{folder}/topic")

    def start(plan):
        return start_message_counter(_source(spark, folder, files), paths, topic=topic, failure=plan)

    _run_until_done(start, failure)
    return read_committed(spark, paths.output, paths.totals).select("count_n", "line")


def message_counter_stream(spark: SparkSession, tables_dir: str, segments: int = 6) -> DataFrame:
    """The message counter as a checkpointed stream: one ``Count: k`` per distinct message."""
    return _counter(spark, tables_dir, "message-counter-stream", segments=segments)


def message_count_after_restart(spark: SparkSession, tables_dir: str, stop_batch: int = 2, segments: int = 6) -> DataFrame:
    """Stop the message counter between writing a batch's lines and saving its count, restart, finish."""
    return _counter(
        spark, tables_dir, "message-count-after-restart", FailurePlan(stop_batch, "after_output"), segments=segments
    )


def feed_status_counts_stream(spark: SparkSession, tables_dir: str, segments: int = 6) -> DataFrame:
    """The feed check as a stream: status counts of distinct messages, errors quarantined.

    The stream is stopped in the middle of the replay, after a batch has set its errors
    aside and before it has counted, and started again on its checkpoint.
    """
    folder, files = _replay(spark, feed_messages(spark, tables_dir), "feed-status-counts-stream", segments)
    paths = StreamPaths(f"{folder}/checkpoint", f"{folder}/counts")

    def start(plan):
        return start_status_counts(_source(spark, folder, files), paths, quarantine=f"{folder}/quarantine", failure=plan)

    _run_until_done(start, FailurePlan(segments // 2, "after_output"))
    return status_totals(spark, paths.output)


def _window_counts(spark: SparkSession, tables_dir: str, job: str, lateness: str, segments: int) -> tuple[StreamPaths, str]:
    folder = work_dir(spark, job)
    files = write_topic_replay(feed_messages(spark, tables_dir), f"{folder}/replay", segments=segments, heartbeat_after=None)
    paths, late = StreamPaths(f"{folder}/checkpoint", f"{folder}/output"), f"{folder}/late"
    start_window_counts(_source(spark, folder, files), paths, late=late, lateness=lateness).awaitTermination()
    return paths, late


def user_window_counts_stream(
    spark: SparkSession, tables_dir: str, lateness: str = "5 seconds", segments: int = 6
) -> DataFrame:
    """Per-user window counts as a stream with a short lateness allowance; late edits are dropped and listed."""
    return punctual_counts(spark, _window_counts(spark, tables_dir, "user-window-counts-stream", lateness, segments)[0].output)


def late_rows_report(spark: SparkSession, tables_dir: str, lateness: str = "5 seconds", segments: int = 6) -> DataFrame:
    """The edits that the window counts drop as late, and how late each was, from the run that counts the rest."""
    late = _window_counts(spark, tables_dir, "late-rows-report", lateness, segments)[1]
    return spark.read.parquet(late).drop("batch_id")


def edit_running_total_edit_time_stream(spark: SparkSession, tables_dir: str, segments: int = 6) -> DataFrame:
    """The flagship stream on the edits' own clock, with the lateness that clock needs."""
    return _flagship(
        spark, feed_messages(spark, tables_dir), "edit-time-total-stream", topic=True, segments=segments,
        lateness="55 minutes", clock=edit_clock(),
    )[1]


def delimited_running_total_stream(spark: SparkSession, tables_dir: str, segments: int = 6) -> DataFrame:
    """The flagship stream fed by the delimited topic, with one stop and restart."""
    return _flagship(
        spark, line_messages(spark, tables_dir), "delimited-total-stream", topic=True, segments=segments,
        failure=FailurePlan(segments // 2, "after_output"), parse=classify_lines,
    )[1]


def _lines(spark: SparkSession, messages: DataFrame, job: str, to_lines, segments: int, **options) -> DataFrame:
    folder = work_dir(spark, job)
    # Lines need no window to close, so the replay ends without a heartbeat.
    files = write_topic_replay(messages, f"{folder}/replay", segments=segments, heartbeat_after=None)
    paths = StreamPaths(f"{folder}/checkpoint", f"{folder}/lines")
    start_lines(_source(spark, folder, files), paths, to_lines, **options).awaitTermination()
    return spark.read.parquet(paths.output).select("partition", "offset", "line")


def structured_edit_feed_stream(spark: SparkSession, tables_dir: str, segments: int = 6) -> DataFrame:
    """The structured edit feed run live: each ok edit's line is printed as its message arrives."""

    def parse(messages: DataFrame) -> DataFrame:
        return parse_feed(messages).select("status", "raw", *FIELD_COLUMNS)

    def to_lines(parsed: DataFrame) -> DataFrame:
        return edit_lines(parsed.where(F.col("status") == "ok"))

    return _lines(spark, feed_messages(spark, tables_dir), "structured-edit-feed-stream", to_lines, segments, parse=parse)


def topic_echo_stream(spark: SparkSession, tables_dir: str, interpolate: bool = True, segments: int = 6) -> DataFrame:
    """The topic echo run live: one labelled line per row read, repeats included."""

    def to_lines(messages: DataFrame) -> DataFrame:
        return echo_lines(messages, interpolate)

    return _lines(spark, line_messages(spark, tables_dir), "topic-echo-stream", to_lines, segments, once=False)


def edit_running_total_arrival_stream(spark: SparkSession, tables_dir: str, segments: int = 6, silence: float = 3.0) -> DataFrame:
    """The flagship stream on the arrival clock: no edit is late, and the last windows close when the feed falls silent.

    The stream is stopped once after writing a batch and goes on from its checkpoint.
    """
    folder = work_dir(spark, "arrival-total-stream")
    files = write_topic_replay(feed_messages(spark, tables_dir), f"{folder}/replay", segments=segments, heartbeat_after=None)
    paths = StreamPaths(f"{folder}/checkpoint", f"{folder}/output")
    topic = TopicSink(f"{folder}/topic")

    def start(failure):
        writer = RunningTotalWriter(paths, topic=topic, failure=failure, clock="arrival", silence=silence)
        source = with_ticks(_source(spark, folder, files))
        return writer, start_edit_running_total(source, paths, trigger={"processingTime": "2 seconds"}, writer=writer)

    run_until_settled(start, FailurePlan(min(2, segments - 1), "after_output"))
    return read_committed(spark, paths.output, paths.totals).select(*WINDOW_COLUMNS)


def edit_total_after_repartition(
    spark: SparkSession, tables_dir: str, partitions: int = 4, new_partitions: int = 12, stop_batch: int = 3, segments: int = 6
) -> DataFrame:
    """Stop the flagship stream, and go on with a new checkpoint and another number of state partitions."""
    folder, files = _replay(spark, feed_messages(spark, tables_dir), "total-after-repartition", segments)
    old, new = (StreamPaths(f"{folder}/{run}/checkpoint", f"{folder}/{run}/output") for run in ("old", "new"))
    stop = FailurePlan(stop_batch, "before_write")
    query = start_edit_running_total(_source(spark, folder, files), old, failure=stop, state_partitions=partitions)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not stop.fired:
            raise
    saved = old.totals.saved_batches(spark)
    start_from = old.totals.last(spark) if saved else None
    start_edit_running_total(
        _source(spark, folder, files), new, start_from=start_from, state_partitions=new_partitions
    ).awaitTermination()
    after = read_committed(spark, new.output, new.totals).select(*WINDOW_COLUMNS)
    return read_committed(spark, old.output, old.totals).select(*WINDOW_COLUMNS).unionByName(after) if saved else after


def stream_output_compaction(spark: SparkSession, tables_dir: str, merge_every: int = 2, segments: int = 6) -> DataFrame:
    """The flagship stream with its committed batches merged into few pieces while it runs; returns the merged output."""
    folder, rows = _flagship(spark, feed_messages(spark, tables_dir), "output-compaction", segments=segments, merge_every=merge_every)
    paths = StreamPaths(f"{folder}/checkpoint", f"{folder}/output")
    merge_batches(spark, paths.output, paths.totals)
    return read_committed(spark, paths.output, paths.totals).select(rows.columns)


def topic_rewind_ledger(spark: SparkSession, tables_dir: str, segments: int = 3) -> DataFrame:
    """The ranges of offsets read from a topic that is delivered twice, with how many messages were counted and ignored."""
    folder = work_dir(spark, "rewind-ledger")
    paths = StreamPaths(f"{folder}/checkpoint", f"{folder}/counts")
    for _ in range(2):
        files = write_topic_replay(feed_messages(spark, tables_dir), f"{folder}/replay", segments=segments, heartbeat_after=None)
        start_message_counter(_source(spark, folder, files), paths).awaitTermination()
    last = paths.totals.last(spark).ranges
    counted = (F.col("last_offset") - F.col("first_offset") + 1).alias("counted")
    return read_ranges(spark, last).select("topic", "partition", "first_offset", "last_offset", counted, "ignored")
