"""Checkpointed streaming jobs over a topic of edit messages.

Every job takes its source, sinks and checkpoint location as arguments.
The read position lives in Spark's checkpoint; totals, open windows and the
ranges of offsets read so far live in per-batch files beside it
(:mod:`editstream.streaming.batch_state`), so a restart on the same
checkpoint resumes with the same read position and the same total.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editstream.functions.render import count_line
from editstream.operators.audit import max_before
from editstream.operators.offset_ranges import take_first_reads
from editstream.operators.running import offset_bucket, running_sum_in_order, running_total
from editstream.functions.envelope import ERROR_STATUSES
from editstream.operators.structure import parse_feed
from editstream.operators.windows import tumbling_start
from editstream.session import small_table
from editstream.sources.topic import MESSAGE_KEY
from editstream.streaming.batch_state import BatchTotals, Progress
from editstream.streaming.merging import merge_batches
from editstream.streaming.replay import HEARTBEAT_PARTITION, is_heartbeat
from editstream.streaming.sinks import ConsoleSink, TopicSink

WINDOW_COLUMNS = ["window_start", "user_name", "channel", "edits", "running_total", "line"]


class InjectedFailure(RuntimeError):
    """Raised on purpose by a recovery drill."""


@dataclass
class FailurePlan:
    """Where a drill stops a job: batch id and step (``before_write``, ``after_output`` or ``after_total``)."""

    batch_id: int
    step: str
    fired: bool = False

    def check(self, batch_id: int, step: str) -> None:
        if not self.fired and batch_id == self.batch_id and step == self.step:
            self.fired = True
            raise InjectedFailure(f"stopped at batch {batch_id}, {step}")


@dataclass
class StreamPaths:
    """Where a stream keeps its checkpoint, totals and durable output."""

    checkpoint: str
    output: str

    def beside(self, name: str) -> str:
        """A folder of the job's own, beside Spark's checkpoint files."""
        return f"{self.checkpoint.rstrip('/')}/_{name}"

    @property
    def totals(self) -> BatchTotals:
        return BatchTotals(self.beside("totals"))

    @property
    def late_rows(self) -> str:
        """Folder with the number of rows dropped as late, by batch; absent while there are none."""
        return self.beside("late_rows")

    @property
    def quarantine(self) -> str:
        """Folder with the messages that were set aside, by batch; absent while there are none."""
        return f"{self.output.rstrip('/')}-quarantine"

    def first_reads(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The messages of a batch that were never read before, however late a repeat comes."""
        ranges = self.beside("ranges")
        before = f"{ranges}/batch_id={batch_id - 1}" if batch_id else None
        return take_first_reads(messages, before, f"{ranges}/batch_id={batch_id}")


def edit_clock(within_ms: int = 600_000) -> Column:
    """The edit's own time where it lies near the message timestamp, else the timestamp."""
    stamp = F.floor(F.unix_micros("timestamp") / 1000)
    near = (F.col("time_ms") != 0) & (F.abs(F.col("time_ms") - stamp) <= within_ms)
    return F.when(near, F.timestamp_millis(F.col("time_ms"))).otherwise(F.col("timestamp"))


_OPEN = "window_start timestamp, user_name string, first struct<clock: timestamp, partition: int, offset: bigint, channel: string>, edits bigint"


@dataclass
class RunningTotalWriter:
    """``foreachBatch`` body of the flagship: window counts and one running total.

    A batch is parsed as it is read, and only the parsed columns are kept to find the
    messages that are new. Malformed ones are set aside, and the edits are added to the
    windows that are still open. Windows that the clock has passed are
    numbered in ``(window_start, user_name)`` order from the saved total on and delivered.
    The batch's progress is saved last: total, clocks, and where the open windows and the
    offsets read so far are stored. A batch that is run again starts from the same
    progress and replaces its own output.

    A window closes when every topic partition, or a heartbeat, is ``lateness`` past its
    end. On the arrival clock (``clock="arrival"``) no edit is late, and no allowance is
    needed. Either way all windows close once nothing has come for
    ``silence`` seconds, if the stream has ticks
    (:func:`editstream.streaming.replay.with_ticks`).
    """

    paths: StreamPaths
    console: ConsoleSink = field(default_factory=ConsoleSink)
    topic: TopicSink | None = None
    threshold: int | None = None
    failure: FailurePlan | None = None
    durable: bool = True
    parse: Callable[[DataFrame], DataFrame] = parse_feed
    clock: Column | str | None = None
    lateness: str = "35 minutes"
    silence: float | None = None
    start_from: Progress | None = None
    state_partitions: int | None = None
    merge_every: int | None = None
    seconds: int = 5
    #: Set when the feed is silent and no window is open.
    settled: threading.Event = field(default_factory=threading.Event)
    _memory: int = 0

    @property
    def on_arrival(self) -> bool:
        return isinstance(self.clock, str) and self.clock == "arrival"

    def _fail(self, batch_id: int, step: str) -> None:
        if self.failure:
            self.failure.check(batch_id, step)

    def _before(self, spark: SparkSession, batch_id: int) -> Progress:
        before = self.paths.totals.progress(spark, batch_id - 1) if batch_id else self.start_from or Progress()
        # An unsaved counter keeps its total in memory only: a restarted job
        # starts again from zero, as a counter without saved state does.
        return before if self.durable else replace(before, total=self._memory)

    def _parsed(self, messages: DataFrame) -> DataFrame:
        """Parsed messages with their ``clock``, narrowed to what a batch needs."""
        parsed = self.parse(messages)
        clock = F.col("timestamp") if self.clock is None or self.on_arrival else self.clock
        kept = [c for c in ("status", "error_text") if c in parsed.columns]
        return parsed.select(*MESSAGE_KEY, "timestamp", clock.alias("clock"), "channel", "user_name", *kept)

    def _clocked(self, parsed: DataFrame, before: Progress) -> DataFrame:
        """Distinct parsed messages with the start of their window; on the arrival clock they get that clock first."""
        columns = parsed.columns
        if self.on_arrival:
            seen = max_before(parsed, partition=["topic", "partition"], order="offset", value="timestamp", out="_seen")
            saved = [(*source, at) for source, at in before.clocks.items()]
            clocks = small_table(parsed.sparkSession, saved, "topic string, partition int, _saved bigint")  # one row per topic partition
            seen = seen.join(F.broadcast(clocks), ["topic", "partition"], "left")
            parsed = seen.withColumn("clock", F.greatest("timestamp", "_seen", F.timestamp_micros("_saved")))
        return parsed.select(*columns, tumbling_start(F.col("clock"), self.seconds).alias("window_start"))

    def _closing(self, clocks: dict, before: Progress, heard: bool) -> int:
        """The clock, in microseconds, up to which windows are closed after this batch."""
        feed = [clock for (_, partition), clock in clocks.items() if partition != HEARTBEAT_PARTITION]
        silent = not heard and self.silence is not None and time.time() - before.heard >= self.silence
        if feed and silent:
            return max(feed) + self.seconds * 1_000_000
        # A heartbeat stands for all partitions, as it comes when they have nothing.
        reached = max(min(feed, default=before.closed), clocks.get((None, HEARTBEAT_PARTITION), before.closed))
        allowance = 0 if self.on_arrival else pd.Timedelta(self.lateness) // pd.Timedelta("1us")
        return max(before.closed, reached - allowance)

    def _deliver(self, closed: DataFrame, carry: int, batch_id: int) -> int:
        """Number closed windows from ``carry`` on, write and publish them; returns the new total."""
        rows = closed.orderBy("window_start", "user_name").withColumn("_part", F.spark_partition_id()).persist()
        cached = [rows]
        try:
            starts, total = {}, carry
            for part in rows.groupBy("_part").agg(F.sum("edits").alias("edits")).orderBy("_part").collect():  # one row per task
                starts[part["_part"]], total = total, total + part["edits"]
            # Kept for the folder, the console and the topic, so that rows are numbered once.
            out = running_sum_in_order(rows, "edits", "_part", starts, "running_total").select(
                *WINDOW_COLUMNS[:-1], count_line(F.col("running_total")).alias("line")
            ).persist()
            cached.insert(0, out)
            out.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                f"{self.paths.output.rstrip('/')}/batch_id={batch_id}"
            )
            self.console.write(out.select("line", *WINDOW_COLUMNS[:2]), batch_id)
            if self.topic is not None:
                self.topic.write(out, batch_id)
        finally:
            for kept in cached:
                kept.unpersist()
        return total

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, cached = batch.sparkSession, []

        def keep(rows: DataFrame) -> DataFrame:
            cached.append(rows.persist())
            return rows

        try:
            self._fail(batch_id, "before_write")
            ranges = f"{self.paths.beside('ranges')}/batch_id={batch_id}"
            after = self._batch(spark, keep(self._parsed(batch)), batch_id, ranges, keep)
            self._fail(batch_id, "after_output")
            self.paths.totals.save(spark, batch_id, after)
            self._memory = after.total
            self._fail(batch_id, "after_total")
            if after.ranges != ranges and after.windows is None:  # only ticks, and no window is open
                self.settled.set()
            if self.merge_every and (batch_id + 1) % self.merge_every == 0:
                merge_batches(spark, self.paths.output, self.paths.totals)
        finally:
            for rows in cached:
                rows.unpersist()

    def _batch(self, spark: SparkSession, rows: DataFrame, batch_id: int, ranges: str, keep: Callable[[DataFrame], DataFrame]) -> Progress:
        before = self._before(spark, batch_id)
        n_messages, beat = rows.agg(F.count_if(~is_heartbeat()), F.unix_micros(F.max(F.when(is_heartbeat(), F.col("timestamp"))))).first()
        messages = rows.where(~is_heartbeat())
        heard = n_messages > 0
        clocks, counts = dict(before.clocks), []
        if heard:
            parsed = keep(self._clocked(take_first_reads(messages, before.ranges, ranges), before))
            is_edit = F.col("status") == "ok" if "status" in parsed.columns else F.col("user_name").isNotNull()
            is_error = F.col("status").isin(*ERROR_STATUSES) if "status" in parsed.columns else F.lit(False)
            is_late = is_edit & (F.unix_micros("window_start") + self.seconds * 1_000_000 <= before.closed)
            # One row per topic partition.
            counts = parsed.groupBy("topic", "partition").agg(
                F.unix_micros(F.max("clock")).alias("clock"), F.count_if(is_late).alias("late"), F.count_if(is_error).alias("errors")
            ).collect()
            clocks |= {(r.topic, r.partition): max(r.clock, clocks.get((r.topic, r.partition), r.clock)) for r in counts}
            if any(r.errors for r in counts):
                errors = parsed.where(is_error).select("partition", "offset", "timestamp", "status", F.col("error_text").alias("text"))
                errors.write.mode("overwrite").parquet(f"{self.paths.quarantine}/batch_id={batch_id}")
            if dropped := sum(r.late for r in counts):
                late = small_table(spark, [(dropped,)], "rows_dropped_as_late bigint")
                late.coalesce(1).write.mode("overwrite").parquet(f"{self.paths.late_rows}/batch_id={batch_id}")
        if beat is not None:
            clocks[(None, HEARTBEAT_PARTITION)] = beat
        closed_until = self._closing(clocks, before, heard)

        windows = spark.read.schema(_OPEN).parquet(before.windows) if before.windows else small_table(spark, [], _OPEN)
        if counts:
            first = F.struct("clock", "partition", "offset", "channel").alias("first")
            edits = parsed.where(is_edit & ~is_late).select("window_start", "user_name", first, F.lit(1).cast("bigint").alias("edits"))
            windows = windows.unionByName(edits).groupBy("window_start", "user_name").agg(F.min("first").alias("first"), F.sum("edits").alias("edits"))
        ends = F.unix_micros("window_start") + self.seconds * 1_000_000
        windows = keep(windows.withColumn("closes", ends <= closed_until))
        n_closed, n_open = windows.agg(F.count_if("closes"), F.count_if(~F.col("closes"))).first()
        stored = before.windows
        if counts or n_closed:
            stored = f"{self.paths.beside('windows')}/batch_id={batch_id}" if n_open else None
            if n_open:
                still_open = windows.where(~F.col("closes")).drop("closes")
                if self.state_partitions:
                    still_open = still_open.repartition(self.state_partitions, "window_start", "user_name")
                still_open.write.mode("overwrite").parquet(stored)
        total = before.total
        if n_closed or batch_id == 0:
            closed = windows.where("closes").select("window_start", "user_name", F.col("first.channel").alias("channel"), "edits")
            total = self._deliver(closed if self.threshold is None else closed.where(F.col("edits") > self.threshold), total, batch_id)
        return Progress(total, closed_until, clocks, ranges if heard else before.ranges, stored, time.time() if heard or not before.heard else before.heard)


def start_edit_running_total(
    messages: DataFrame, paths: StreamPaths, *, trigger: dict | None = None, writer: RunningTotalWriter | None = None, **options
) -> StreamingQuery:
    """Start the flagship stream: per-user window counts and one durable running total.

    ``messages`` is a streaming DataFrame of topic messages (see
    :func:`editstream.sources.topic.read_topic_stream`). The options are those of
    :class:`RunningTotalWriter`: ``threshold`` keeps only bursts (windows with more edits
    than it) before the total; ``durable=False`` keeps the total in memory only, so it
    starts again from zero when the job restarts; ``parse`` reads another feed
    (:func:`editstream.operators.structure.classify_lines` the delimited one); ``clock``
    sets another clock (see :func:`edit_clock`); ``start_from`` goes on from the progress
    of another checkpoint. ``trigger`` defaults to ``availableNow``. Rows dropped as late
    are counted per batch in ``paths.late_rows``, malformed messages are in
    ``paths.quarantine``.
    """
    return (
        messages.writeStream.outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(writer or RunningTotalWriter(paths, **options))
        .start()
    )


@dataclass
class MessageCounterWriter:
    """``foreachBatch`` body of the message counter: ``Count: k`` per message."""

    paths: StreamPaths
    topic: TopicSink | None = None
    failure: FailurePlan | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = self.paths.first_reads(batch.where(~is_heartbeat()).select(*MESSAGE_KEY), batch_id)
        rows = fresh.withColumn("_one", F.lit(1).cast("bigint")).persist()
        try:
            if self.failure:
                self.failure.check(batch_id, "before_write")
            carry = self.paths.totals.carry(spark, batch_id)
            numbered = running_total(
                rows, value="_one", order=["partition", "offset"],
                buckets=[F.col("partition"), offset_bucket(F.col("offset"))], out="count_n", materialize=False,
            )
            out = numbered.select((F.col("count_n") + F.lit(carry)).alias("count_n")).withColumn(
                "line", count_line(F.col("count_n"))
            )
            out.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                f"{self.paths.output.rstrip('/')}/batch_id={batch_id}"
            )
            if self.topic is not None:
                self.topic.write(spark.read.parquet(f"{self.paths.output.rstrip('/')}/batch_id={batch_id}"), batch_id)
            if self.failure:
                self.failure.check(batch_id, "after_output")
            ranges = f"{self.paths.beside('ranges')}/batch_id={batch_id}"
            self.paths.totals.save(spark, batch_id, Progress(carry + rows.count(), ranges=ranges))
            if self.failure:
                self.failure.check(batch_id, "after_total")
        finally:
            rows.unpersist()


def start_message_counter(
    messages: DataFrame,
    paths: StreamPaths,
    *,
    topic: TopicSink | None = None,
    trigger: dict | None = None,
    failure: FailurePlan | None = None,
) -> StreamingQuery:
    """Start the message counter: every distinct message gets the next ``Count: k``.

    Any topic will do, the delimited one included. Late messages count too, and a
    message that is read again never does.
    """
    return (
        messages.select(*MESSAGE_KEY).writeStream.outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(MessageCounterWriter(paths, topic, failure))
        .start()
    )


@dataclass
class StatusWriter:
    """``foreachBatch`` body of the feed check: counts and errors of each batch."""

    paths: StreamPaths
    quarantine: str
    failure: FailurePlan | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.failure:
            self.failure.check(batch_id, "before_write")
        parsed = parse_feed(batch.where(~is_heartbeat())).select(*MESSAGE_KEY, "timestamp", "status", "error_text").persist()
        rows = self.paths.first_reads(parsed, batch_id)
        try:
            errors = rows.where(F.col("status").isin(*ERROR_STATUSES))
            errors.select("partition", "offset", "timestamp", "status", F.col("error_text").alias("text")).write.mode(
                "overwrite"
            ).parquet(f"{self.quarantine.rstrip('/')}/batch_id={batch_id}")
            if self.failure:
                self.failure.check(batch_id, "after_output")
            rows.groupBy("status").agg(F.count(F.lit(1)).alias("messages")).write.mode("overwrite").parquet(
                f"{self.paths.output.rstrip('/')}/batch_id={batch_id}"
            )
        finally:
            parsed.unpersist()


def start_status_counts(
    messages: DataFrame,
    paths: StreamPaths,
    *,
    quarantine: str,
    trigger: dict | None = None,
    failure: FailurePlan | None = None,
) -> StreamingQuery:
    """Start the feed check: each message is parsed once, counted by status, and set aside if malformed.

    Every batch writes its own counts and errors, replacing those of an interrupted
    attempt; :func:`status_totals` sums them up. Late messages count too, repeats never.
    """
    return (
        messages.writeStream.outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(StatusWriter(paths, quarantine, failure))
        .start()
    )


def status_totals(spark: SparkSession, output: str) -> DataFrame:
    """Messages per status over all batches so far."""
    return spark.read.parquet(output).groupBy("status").agg(F.sum("messages").alias("messages"))


def start_lines(
    messages: DataFrame,
    paths: StreamPaths,
    to_lines: Callable[[DataFrame], DataFrame],
    *,
    parse: Callable[[DataFrame], DataFrame] | None = None,
    console: ConsoleSink | None = None,
    once: bool = True,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a feed of text lines: each message is turned into its line and printed as it arrives.

    ``to_lines`` gives ``partition, offset, line``. It gets the messages, or with ``parse``
    what that makes of them, kept for the batch: a test on the parsed columns would
    otherwise parse every message once more. With ``once`` a range that is read
    twice gives each line once, however late it comes again. Lines are kept per batch
    in ``paths.output``.
    """
    console = console or ConsoleSink()

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{paths.output.rstrip('/')}/batch_id={batch_id}"
        messages = batch.persist() if once else batch
        fresh = paths.first_reads(messages, batch_id) if once else messages
        rows = parse(fresh).persist() if parse else fresh
        lines = to_lines(rows)
        lines.write.mode("overwrite").parquet(folder)
        rows.unpersist()
        messages.unpersist()
        console.write(batch.sparkSession.read.schema(lines.schema).parquet(folder), batch_id)

    return (
        messages.writeStream.outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(write)
        .start()
    )


@dataclass
class PunctualCountsWriter:
    """``foreachBatch`` body of the window counts: edits in time are counted, late ones are listed.

    An edit is late when an earlier message of its topic partition is stamped at or
    after the end of the edit's window plus the allowance. The latest timestamp of
    each partition is carried from batch to batch beside the checkpoint. Every step
    replaces what an interrupted attempt of the same batch left.
    """

    paths: StreamPaths
    late: str
    lateness: str
    failure: FailurePlan | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, source, seconds = batch.sparkSession, ["topic", "partition"], 5
        clocks = f"{self.paths.checkpoint.rstrip('/')}/_clocks"
        parsed = parse_feed(batch.where(~is_heartbeat())).select(*MESSAGE_KEY, "timestamp", "status", "user_name", "channel").persist()
        rows = self.paths.first_reads(parsed, batch_id).persist()
        try:
            latest = rows.groupBy(*source).agg(F.max("timestamp").alias("latest"))
            seen = max_before(rows, partition=source, order="offset", value="timestamp", out="seen")
            if batch_id:
                before = spark.read.schema(latest.schema).parquet(f"{clocks}/batch_id={batch_id - 1}")
                latest = latest.union(before).groupBy(*source).agg(F.max("latest").alias("latest"))
                seen = seen.join(before, source, "left").withColumn("seen", F.greatest("seen", "latest"))
            edits = seen.where(F.col("status") == "ok").withColumn("window_start", tumbling_start(F.col("timestamp"), seconds))
            closed = F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS") + F.expr(f"INTERVAL {self.lateness}")
            edits = edits.withColumn("is_late", F.coalesce(F.col("seen") >= closed, F.lit(False)))
            behind = F.floor((F.unix_micros("seen") - F.unix_micros("timestamp")) / 1000).cast("bigint")
            edits.where("is_late").select(
                "partition", "offset", "timestamp", "user_name", "window_start", behind.alias("lateness_ms")
            ).write.mode("overwrite").parquet(f"{self.late.rstrip('/')}/batch_id={batch_id}")
            if self.failure:
                self.failure.check(batch_id, "before_write")
            edits.where("not is_late").groupBy("window_start", "user_name").agg(
                F.min(F.struct("timestamp", "partition", "offset", "channel")).alias("first"), F.count(F.lit(1)).alias("edits")
            ).write.mode("overwrite").parquet(f"{self.paths.output.rstrip('/')}/batch_id={batch_id}")
            if self.failure:
                self.failure.check(batch_id, "after_output")
            latest.write.mode("overwrite").parquet(f"{clocks}/batch_id={batch_id}")
        finally:
            rows.unpersist()
            parsed.unpersist()


def start_window_counts(
    messages: DataFrame,
    paths: StreamPaths,
    *,
    late: str,
    lateness: str = "5 seconds",
    trigger: dict | None = None,
    failure: FailurePlan | None = None,
) -> StreamingQuery:
    """Per-user window counts with a short lateness allowance; edits dropped as late are listed in ``late``.

    Each batch adds its share of a window's count to ``paths.output``; read the sums
    with :func:`punctual_counts`.
    """
    return (
        messages.writeStream.outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(PunctualCountsWriter(paths, late, lateness, failure))
        .start()
    )


def punctual_counts(spark: SparkSession, output: str) -> DataFrame:
    """Edits per user and window so far, with the channel of the earliest one."""
    sums = spark.read.parquet(output).groupBy("window_start", "user_name").agg(F.min("first").alias("first"), F.sum("edits").alias("edits"))
    end = F.col("window_start") + F.expr("INTERVAL 5 SECONDS")
    return sums.select("window_start", end.alias("window_end"), "user_name", F.col("first.channel").alias("channel"), "edits")
