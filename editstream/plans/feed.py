"""Jobs over the raw JSON edit topic (``feed_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.functions.envelope import ERROR_STATUSES
from editstream.functions.render import count_line, edit_text_line
from editstream.operators.running import offset_bucket, running_total, window_user_running_total
from editstream.operators.structure import (
    EDIT_COLUMNS,
    feed_edits,
    with_flags,
)
from editstream.operators.windows import millis_clock, window_counts
from editstream.plans.delivery import delivered, printed, stored
from editstream.plans.tables import edit_archive, feed_messages
from editstream.sources.archive import archive_edits
from editstream.sources.topic import MESSAGE_KEY
from editstream.sources.topic import message_text as decode_messages
from editstream.streaming.sinks import ConsoleSink, TopicSink

FIELD_COLUMNS = ["partition", "offset", "channel", "time_ms", "source", *EDIT_COLUMNS]
FLAG_NAMES = ["is_minor", "is_new", "is_unpatrolled", "is_bot_edit", "is_special", "is_talk"]
RUNNING_COLUMNS = ["window_start", "user_name", "channel", "edits", "running_total", "line"]


def message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message with its value decoded as UTF-8."""
    return decode_messages(feed_messages(spark, tables_dir))


def feed_dedup(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The topic with repeated reads removed, written to ``target``; producer retries stay.

    Copies of a message are equal in every column, so ``distinct`` keeps one
    row per (topic, partition, offset) through a hash aggregate.
    """
    return stored(feed_messages(spark, tables_dir).distinct(), "feed-dedup", target)


def json_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope fields and parse status of every distinct message."""
    cols = ["partition", "offset", "status", "channel", "raw", "time_ms", "source"]
    return feed_edits(feed_messages(spark, tables_dir), cols, statuses=None).select(*cols)


def edit_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six edit columns of every ok edit, with its envelope fields."""
    return feed_edits(feed_messages(spark, tables_dir), FIELD_COLUMNS).select(*FIELD_COLUMNS)


def _flags(spark: SparkSession, tables_dir: str, talk_from: str) -> DataFrame:
    edits = feed_edits(feed_messages(spark, tables_dir), ["partition", "offset", "title", "flag_text"])
    return with_flags(edits, talk_from).select("partition", "offset", "flags.*")


def edit_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags of every ok edit, with the talk test on the flag text (the compatible form)."""
    return _flags(spark, tables_dir, "flag_text")


def edit_flags_talk_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags of every ok edit, with the talk test on the page title."""
    return _flags(spark, tables_dir, "title")


def checked_feed(
    spark: SparkSession, tables_dir: str, columns: list[str], quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """The feed parsed once, without the messages that have an error status.

    Those are set aside in the folder ``quarantine`` with their reason and text;
    with ``strict`` the first of them stops the job instead.
    """
    wanted = list(dict.fromkeys(["status", "timestamp", "error_text", *columns]))
    parsed = stored(feed_edits(feed_messages(spark, tables_dir), wanted, statuses=None, strict=strict), "checked-feed")
    if not strict:
        stored(_errors(parsed), "quarantine", quarantine)
    return parsed


def _errors(parsed: DataFrame) -> DataFrame:
    errors = parsed.where(F.col("status").isin(*ERROR_STATUSES))
    return errors.select("partition", "offset", "timestamp", "status", F.col("error_text").alias("text"))


def feed_status_counts(
    spark: SparkSession, tables_dir: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Distinct messages per parse status; errors go to ``quarantine`` or, with ``strict``, stop the job."""
    parsed = checked_feed(spark, tables_dir, [], quarantine, strict)
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))


def feed_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Messages with an error status, with their reason and text, in a folder of their own."""
    columns = ["timestamp", "status", "error_text"]
    return stored(_errors(feed_edits(feed_messages(spark, tables_dir), columns, statuses=ERROR_STATUSES)), "quarantine", target)


def strict_edit_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ok edits, but the job fails on the first malformed message."""
    return feed_edits(feed_messages(spark, tables_dir), FIELD_COLUMNS, strict=True).select(*FIELD_COLUMNS)


def edit_lines(edits: DataFrame) -> DataFrame:
    """``partition, offset, line``: each edit in its fixed ``Edit{...}`` text form."""
    c = F.col
    line = edit_text_line(
        c("channel"), c("raw"), c("time_ms"), c("source"), c("title"), c("user_name"),
        c("flag_text"), c("diff_bytes"), c("diff_url"), c("summary"), c("flags"),
    )
    return with_flags(edits, "flag_text").select("partition", "offset", line.alias("line"))


def structured_edit_feed(spark: SparkSession, tables_dir: str, console: ConsoleSink | None = None) -> DataFrame:
    """Each ok edit in its fixed text form, printed line by line."""
    edits = feed_edits(feed_messages(spark, tables_dir), FIELD_COLUMNS + ["raw"])
    return printed(edit_lines(edits), "structured-edit-feed", console)


def unknown_envelope_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level envelope keys the edit record does not know, with message counts."""
    parsed = feed_edits(feed_messages(spark, tables_dir), ["unknown_keys"], statuses=None)
    keys = parsed.select(F.explode(F.array_distinct("unknown_keys")).alias("key_name"))
    return keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("messages"))


def message_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message numbered in (partition, offset) order, as ``Count: N``."""
    messages = feed_messages(spark, tables_dir).select(*MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)
    numbered = running_total(
        messages.withColumn("_one", F.lit(1).cast("bigint")),
        value="_one",
        order=["partition", "offset"],
        buckets=[F.col("partition"), offset_bucket(F.col("offset"))],
        out="count_n",
    )
    return numbered.select("partition", "offset", "count_n", count_line(F.col("count_n")).alias("line"))


# ---- windows over the edits ----------------------------------------------------------


def ok_window_edits(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """The ok edits with what window jobs need: clock, order and user."""
    cols = ["timestamp", "partition", "offset", "user_name", "channel", *(extra or [])]
    return feed_edits(feed_messages(spark, tables_dir), cols)


def user_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per user and 5-second window of the message timestamp."""
    counts = window_counts(ok_window_edits(spark, tables_dir))
    return counts.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 5 SECONDS")).alias("window_end"),
        "user_name",
        "channel",
        "edits",
    )


def user_window_counts_edit_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per user and 5-second window of the envelope's edit time."""
    edits = ok_window_edits(spark, tables_dir, ["time_ms"]).withColumn("_clock", millis_clock(F.col("time_ms")))
    counts = window_counts(edits, clock="_clock", order=("time_ms", "partition", "offset"))
    return counts.select("window_start", "user_name", "channel", "edits")


def window_bursts(spark: SparkSession, tables_dir: str, threshold: int = 2) -> DataFrame:
    """User windows with more than ``threshold`` edits."""
    return user_window_counts(spark, tables_dir).where(F.col("edits") > threshold)


def user_window_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits and bytes added and removed per user and 5-second window."""
    edits = ok_window_edits(spark, tables_dir, ["diff_bytes"])
    d = F.col("diff_bytes").cast("bigint")
    counts = window_counts(
        edits,
        first_of=None,
        extra_aggs=[
            F.sum(F.when(d > 0, d).otherwise(0)).alias("bytes_added"),
            F.sum(F.when(d < 0, -d).otherwise(0)).alias("bytes_removed"),
        ],
    )
    return counts.select(
        "window_start", "user_name", "edits", "bytes_added", "bytes_removed",
        (F.col("bytes_added") - F.col("bytes_removed")).alias("net_bytes"),
    )


def _with_lines(totals: DataFrame) -> DataFrame:
    return totals.select(*RUNNING_COLUMNS[:-1], count_line(F.col("running_total")).alias("line"))


def _window_totals(
    spark: SparkSession, tables_dir: str, job: str, threshold: int, output: str | None, topic: TopicSink | None,
    console: ConsoleSink | None, quarantine: str | None,
) -> DataFrame:
    """Window counts above ``threshold`` with one running total, delivered to all sinks."""
    parsed = checked_feed(spark, tables_dir, ["user_name", "channel"], quarantine)
    counts = window_counts(parsed.where(F.col("status") == "ok")).where(F.col("edits") > threshold)
    totals = _with_lines(window_user_running_total(counts))
    return delivered(totals, job, order=["window_start", "user_name"], output=output, topic=topic, console=console)


def edit_running_total(
    spark: SparkSession, tables_dir: str, *, output: str | None = None, topic: TopicSink | None = None,
    console: ConsoleSink | None = None, quarantine: str | None = None,
) -> DataFrame:
    """Flagship: per-user 5-second window counts and one global running total as ``Count: N``.

    The lines are published to ``topic`` and printed, the rows kept in the folder
    ``output``, and malformed messages set aside in ``quarantine``. Sinks that
    aren't given are new folders below the shared checkpoint root.
    """
    return _window_totals(spark, tables_dir, "edit-running-total", 0, output, topic, console, quarantine)


def burst_running_total(
    spark: SparkSession, tables_dir: str, threshold: int = 2, *, output: str | None = None,
    topic: TopicSink | None = None, console: ConsoleSink | None = None, quarantine: str | None = None,
) -> DataFrame:
    """The flagship total over burst windows only (more than ``threshold`` edits)."""
    return _window_totals(spark, tables_dir, "burst-running-total", threshold, output, topic, console, quarantine)


def edit_total_since_restart(spark: SparkSession, tables_dir: str, restart_at: str | None = None) -> DataFrame:
    """The flagship total from a counter without saved state: it restarts at ``restart_at``.

    Without ``restart_at`` the restart is put at the middle window of the feed.
    """
    # Counted once: the default restart point and the totals both read the counts.
    counts = stored(window_counts(ok_window_edits(spark, tables_dir)), "restart-counts")
    if restart_at is None:
        # One aggregate row: the middle of the feed's window range.
        bounds = counts.agg(
            F.min(F.unix_micros("window_start")).alias("lo"), F.max(F.unix_micros("window_start")).alias("hi")
        ).first()
        if bounds is None or bounds["lo"] is None:
            restart_micros = 0
        else:
            middle = (bounds["lo"] + bounds["hi"]) // 2
            restart_micros = middle - middle % 5_000_000
        restart = F.timestamp_micros(F.lit(restart_micros).cast("bigint"))
    else:
        restart = F.lit(restart_at).cast("timestamp")
    segment = (F.col("window_start") >= restart).cast("int")
    totals = window_user_running_total(counts.withColumn("_segment", segment), partition_by=["_segment"])
    return _with_lines(totals)


def edit_time_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, the delay between the edit's own time and its message timestamp."""
    edits = feed_edits(feed_messages(spark, tables_dir), ["timestamp", "time_ms", "channel"]).where(
        F.col("time_ms") != 0
    )
    lag = F.floor(F.unix_micros("timestamp") / 1000).cast("bigint") - F.col("time_ms")
    return (
        edits.select("channel", lag.alias("lag_ms"))
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("edits"),
            F.min("lag_ms").alias("min_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.avg("lag_ms").alias("avg_lag_ms"),
        )
    )


def burst_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many user windows have each edit count."""
    counts = window_counts(ok_window_edits(spark, tables_dir), first_of=None)
    return counts.groupBy("edits").agg(
        F.count(F.lit(1)).alias("windows"), (F.col("edits") * F.count(F.lit(1))).alias("edit_total")
    )


def user_burst_summary(spark: SparkSession, tables_dir: str, threshold: int = 2) -> DataFrame:
    """Per user: edits, active windows, burst windows and the largest burst."""
    counts = window_counts(ok_window_edits(spark, tables_dir), first_of=None)
    return counts.groupBy("user_name").agg(
        F.sum("edits").alias("edits"),
        F.count(F.lit(1)).alias("active_windows"),
        F.count(F.when(F.col("edits") > threshold, 1)).alias("burst_windows"),
        F.max("edits").alias("max_window_edits"),
    )


def flag_counts_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel of the live feed, how many edits carry each flag."""
    edits = with_flags(feed_edits(feed_messages(spark, tables_dir), ["channel", "title", "flag_text"]))

    def n(flag: str) -> F.Column:
        return F.count(F.when(F.col(f"flags.{flag}"), 1))

    return edits.groupBy("channel").agg(
        F.count(F.lit(1)).alias("edits"),
        n("is_minor").alias("minor"),
        n("is_new").alias("new_pages"),
        n("is_unpatrolled").alias("unpatrolled"),
        n("is_bot_edit").alias("bot"),
        n("is_special").alias("special"),
        n("is_talk").alias("talk"),
    )


def new_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editors of the live feed whom the archive has never seen, with their first edit."""
    edits = feed_edits(feed_messages(spark, tables_dir), ["timestamp", "user_name", "channel", "title"])
    place = F.struct("timestamp", "partition", "offset", "channel", "title")
    users = edits.groupBy("user_name").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("edits"))
    known = archive_edits(edit_archive(spark, tables_dir), ["user_name"]).select("user_name").distinct()
    return users.join(known, "user_name", "left_anti").select(
        "user_name", F.col("first.timestamp").alias("first_timestamp"), "first.channel", "first.title", "edits"
    )
