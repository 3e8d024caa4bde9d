"""Jobs over the typed edit archive (``edit_archive``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.functions.addresses import is_ip_address
from editstream.functions.render import count_line
from editstream.operators.audit import previous_value
from editstream.operators.ranking import top_k, top_k_per_group
from editstream.operators.running import hour_of, running_total, window_user_running_total
from editstream.operators.sessions import gap_sessions
from editstream.operators.windows import sliding_counts, tumbling_start, window_counts
from editstream.plans.delivery import stored
from editstream.plans.tables import edit_archive
from editstream.sources.archive import archive_edits


def _edits(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return archive_edits(edit_archive(spark, tables_dir), columns)


def _flag(name: str) -> F.Column:
    """A flag of the stored struct; null flags count as false."""
    return F.coalesce(F.col(f"flags.{name}"), F.lit(False))


def _bytes_added() -> F.Column:
    d = F.col("diff_bytes").cast("bigint")
    return F.sum(F.when(d > 0, d).otherwise(0))


def _bytes_removed() -> F.Column:
    d = F.col("diff_bytes").cast("bigint")
    return F.sum(F.when(d < 0, -d).otherwise(0))


def archive_running_total(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Backfill of the flagship: window counts and the global total over the archive, written to ``target``."""
    edits = _edits(spark, tables_dir, ["timestamp", "user_name", "channel"])
    totals = window_user_running_total(window_counts(edits))
    lines = totals.select(
        "window_start", "user_name", "channel", "edits", "running_total",
        count_line(F.col("running_total")).alias("line"),
    )
    return stored(lines, "archive-running-total", target)


def channel_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits and distinct editors per channel and 5-second window."""
    edits = _edits(spark, tables_dir, ["timestamp", "channel", "user_name"])
    return edits.groupBy(tumbling_start(F.col("timestamp"), 5).alias("window_start"), "channel").agg(
        F.count(F.lit(1)).alias("edits"), F.count_distinct("user_name").alias("editors")
    )


def user_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user window counts with a running total kept per user."""
    edits = _edits(spark, tables_dir, ["timestamp", "user_name"])
    counts = window_counts(edits, first_of=None)
    totals = running_total(
        counts, value="edits", order=["window_start"], buckets=[hour_of(F.col("window_start"))],
        out="user_total", partition_by=["user_name"],
    )
    return totals.select("window_start", "user_name", "edits", "user_total")


def channel_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-channel window counts with a running total kept per channel."""
    edits = _edits(spark, tables_dir, ["timestamp", "channel"])
    counts = window_counts(edits, key="channel", first_of=None)
    totals = running_total(
        counts, value="edits", order=["window_start"], buckets=[hour_of(F.col("window_start"))],
        out="channel_total", partition_by=["channel"],
    )
    return totals.select(
        "window_start", "channel", "edits", "channel_total", count_line(F.col("channel_total")).alias("line")
    )


def page_bursts(spark: SparkSession, tables_dir: str, threshold: int = 2) -> DataFrame:
    """Pages edited more than ``threshold`` times within one 5-second window."""
    edits = _edits(spark, tables_dir, ["timestamp", "title", "user_name"]).where(F.col("title").isNotNull())
    counts = edits.groupBy(tumbling_start(F.col("timestamp"), 5).alias("window_start"), "title").agg(
        F.count(F.lit(1)).alias("edits"), F.count_distinct("user_name").alias("editors")
    )
    return counts.where(F.col("edits") > threshold)


def user_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity over the whole archive."""
    edits = _edits(spark, tables_dir, ["timestamp", "user_name", "channel", "diff_bytes", "flags"])
    return edits.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("edits"),
        F.min("timestamp").alias("first_edit"),
        F.max("timestamp").alias("last_edit"),
        F.count_distinct("channel").alias("channels"),
        _bytes_added().alias("bytes_added"),
        _bytes_removed().alias("bytes_removed"),
        F.count(F.when(_flag("is_bot_edit"), 1)).alias("bot_edits"),
    )


def top_users_per_window(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most active users of each 5-second window."""
    edits = _edits(spark, tables_dir, ["timestamp", "user_name"])
    counts = window_counts(edits, first_of=None)
    ranked = top_k_per_group(
        counts, group=["window_start"], order=[F.col("edits").desc(), F.col("user_name")], k=k
    )
    return ranked.select("window_start", "rank", "user_name", "edits")


def top_pages(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most edited pages, with their distinct editors."""
    edits = _edits(spark, tables_dir, ["title", "user_name"]).where(F.col("title").isNotNull())
    pages = edits.groupBy("title").agg(
        F.count(F.lit(1)).alias("edits"), F.count_distinct("user_name").alias("editors")
    )
    ranked = top_k(pages, order=[F.col("edits").desc(), F.col("title")], k=k)
    return ranked.select("rank", "title", "edits", "editors")


def channel_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rollup per channel."""
    edits = _edits(spark, tables_dir, ["timestamp", "channel", "user_name", "diff_bytes", "flags"])
    return edits.groupBy(tumbling_start(F.col("timestamp"), 3600).alias("hour_start"), "channel").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_distinct("user_name").alias("editors"),
        _bytes_added().alias("bytes_added"),
        _bytes_removed().alias("bytes_removed"),
        F.count(F.when(_flag("is_bot_edit"), 1)).alias("bot_edits"),
        F.count(F.when(_flag("is_new"), 1)).alias("new_pages"),
        F.count(F.when(_flag("is_minor"), 1)).alias("minor_edits"),
    )


def bot_activity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bot-flagged edits per minute."""
    edits = _edits(spark, tables_dir, ["timestamp", "flags"])
    per_minute = edits.groupBy(tumbling_start(F.col("timestamp"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("edits"), F.count(F.when(_flag("is_bot_edit"), 1)).alias("bot_edits")
    )
    return per_minute.withColumn("bot_share", F.col("bot_edits") / F.col("edits"))


def first_edit_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page, its earliest edit and its number of edits."""
    edits = _edits(spark, tables_dir, ["timestamp", "title", "user_name", "flags"]).where(F.col("title").isNotNull())
    first = F.min_by(
        F.struct("user_name", "timestamp", "partition", "offset", _flag("is_new").alias("is_new")),
        F.struct("timestamp", "partition", "offset"),
    )
    pages = edits.groupBy("title").agg(first.alias("_first"), F.count(F.lit(1)).alias("edits"))
    return pages.select("title", "_first.*", "edits")


def anonymous_edit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of edits by unregistered editors (IP address user names) per channel."""
    edits = _edits(spark, tables_dir, ["channel", "user_name"])
    per_channel = edits.groupBy("channel").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count(F.when(is_ip_address(F.col("user_name")), 1)).alias("anonymous_edits"),
    )
    return per_channel.withColumn("anonymous_share", F.col("anonymous_edits") / F.col("edits"))


def large_edits(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest changes by absolute size per channel."""
    edits = _edits(spark, tables_dir, ["channel", "user_name", "title", "diff_bytes"])
    ranked = top_k_per_group(
        edits,
        group=["channel"],
        order=[F.abs(F.col("diff_bytes").cast("bigint")).desc(), F.col("partition"), F.col("offset")],
        k=k,
    )
    return ranked.select("channel", "rank", "partition", "offset", "user_name", "title", "diff_bytes")


def summary_term_search(spark: SparkSession, tables_dir: str, term: str = "revert") -> DataFrame:
    """Edits whose summary contains ``term``, ignoring case."""
    edits = _edits(spark, tables_dir, ["user_name", "title", "summary"])
    found = edits.where(F.lower(F.col("summary")).contains(term.lower()))
    return found.select("partition", "offset", "user_name", "title", "summary")


def user_edit_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 30) -> DataFrame:
    """Each user's edits grouped into sessions split by more than ``gap_seconds`` of quiet."""
    edits = _edits(spark, tables_dir, ["timestamp", "user_name"])
    return gap_sessions(edits, key="user_name", clock="timestamp", gap_seconds=gap_seconds)


def user_sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's edits in 1-minute windows sliding every 5 seconds."""
    edits = _edits(spark, tables_dir, ["timestamp", "user_name"])
    return sliding_counts(edits, length_seconds=60, slide_seconds=5)


def approx_distinct_editors_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct editors per channel and minute (HyperLogLog++)."""
    edits = _edits(spark, tables_dir, ["timestamp", "channel", "user_name"])
    per_minute = edits.groupBy(tumbling_start(F.col("timestamp"), 60).alias("minute_start"), "channel").agg(
        F.count(F.lit(1)).alias("edits"),
        F.approx_count_distinct("user_name", rsd=0.01).alias("_est"),
    )
    return per_minute.select(
        "minute_start", "channel", "edits", F.greatest(F.col("_est"), F.lit(1)).cast("bigint").alias("editors_estimate")
    )


def approx_diff_bytes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the size change per channel."""
    edits = _edits(spark, tables_dir, ["channel", "diff_bytes"])
    q = F.percentile_approx(F.coalesce(F.col("diff_bytes"), F.lit(0)), [0.5, 0.9, 0.99], 10000)
    per_channel = edits.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_channel.select(
        "channel", "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def revert_network(spark: SparkSession, tables_dir: str, terms: tuple[str, ...] = ("revert", "undo")) -> DataFrame:
    """Who reverts whom, how often, and whether the other does so too.

    A revert is an edit whose summary holds a term; it undoes the edit before it on
    the page. Reverts of one's own edits and pages without title or channel are left out.
    """
    edits = _edits(spark, tables_dir, ["timestamp", "channel", "title", "user_name", "summary"])
    summary = F.lower(F.coalesce("summary", F.lit("")))
    reverts = F.array_max(F.array(*[summary.contains(term.lower()) for term in terms]))
    placed = edits.where(F.col("channel").isNotNull() & F.col("title").isNotNull()).select(
        "channel", "title", "user_name", reverts.alias("reverts"), F.struct("timestamp", "partition", "offset").alias("at")
    )
    # Hour by hour, so that no task holds all edits of a busy page.
    before = previous_value(placed, partition=["channel", "title"], order="at", value="user_name", out="reverted_user", chunk=hour_of(F.col("at.timestamp")))
    pairs = before.where(F.col("reverts") & (F.col("user_name") != F.col("reverted_user")))
    pairs = pairs.groupBy("user_name", "reverted_user").agg(F.count(F.lit(1)).alias("reverts"))
    back = pairs.select(F.col("reverted_user").alias("user_name"), F.col("user_name").alias("reverted_user"), F.lit(True).alias("back"))
    return pairs.join(back, ["user_name", "reverted_user"], "left").select(
        "user_name", "reverted_user", "reverts", F.coalesce("back", F.lit(False)).alias("mutual")
    )
