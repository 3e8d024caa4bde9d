"""Jobs that combine the feed and the archive, or learn from them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.operators.classifier import edit_features, score_bot_edits, train_bot_classifier
from editstream.operators.components import bipartite_components
from editstream.operators.merge import upsert
from editstream.operators.structure import feed_edits, with_flags
from editstream.plans.delivery import stored
from editstream.plans.tables import edit_archive, feed_messages
from editstream.session import work_dir
from editstream.sources.archive import ARCHIVE_KEY, archive_edits

ARCHIVE_COLUMNS = [
    "partition", "offset", "timestamp", "channel", "raw", "time_ms", "source", "title", "user_name",
    "flag_text", "diff_bytes", "diff_url", "summary", "flags",
]


def heavy_hitter_users(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Users who make at least ``share`` of all ok edits in the feed, with estimated edit counts.

    One pass and one aggregate: a sketch of the most frequent users beside the number
    of edits. The sketch never estimates too low, so no user is missed, and its error
    stays far below a thousandth of all edits.
    """
    edits = feed_edits(feed_messages(spark, tables_dir), ["user_name"])
    top = F.expr(f"approx_top_k(user_name, {int(2 / share)}, {max(10_000, int(100 / share))})")
    found = edits.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).select("n", F.explode("top").alias("user"))
    return found.where(F.col("user.count") >= share * F.col("n")).select(
        F.col("user.item").alias("user_name"), F.col("user.count").alias("estimated_edits")
    )


def coeditor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editors grouped into communities linked by pages they both edited."""
    edits = archive_edits(edit_archive(spark, tables_dir), ["user_name", "title"]).where(F.col("title").isNotNull())
    components = bipartite_components(edits.select("user_name", "title"), node="user_name", via="title")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select("user_name", "component", "component_size")


def edit_archive_merge(
    spark: SparkSession, tables_dir: str, target: str | None = None, base: str | None = None
) -> DataFrame:
    """Upsert the feed's ok edits into the archive, keyed by (partition, offset).

    The result is a new version of the archive in the folder ``target``, which must not
    exist yet (by default a fresh one below the shared checkpoint root). ``base`` is an
    earlier version to go on from; without it the captured archive is. Merging the same
    feed into its own result changes no row.
    """
    archive = spark.read.parquet(base) if base else archive_edits(edit_archive(spark, tables_dir))
    columns = [c for c in ARCHIVE_COLUMNS if c not in ("partition", "offset", "flags")]
    # Parsed once: the merge reads the incoming edits for their keys and for their rows.
    incoming = stored(with_flags(feed_edits(feed_messages(spark, tables_dir), columns)).drop("topic"), "incoming-edits")
    return stored(upsert(archive.select(*ARCHIVE_COLUMNS), incoming, ARCHIVE_KEY), "edit-archive", target)


def _featured_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    edits = feed_edits(
        feed_messages(spark, tables_dir), ["timestamp", "user_name", "title", "summary", "diff_bytes"]
    )
    # Parsed once: the features read the edits several times.
    return edit_features(stored(edits, "classifier-edits"))


def train_archive_bot_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> tuple[PipelineModel, str]:
    """Fit the bot classifier on the archive's flagged edits and save it."""
    archive = archive_edits(
        edit_archive(spark, tables_dir), ["timestamp", "user_name", "title", "summary", "diff_bytes", "flags"]
    ).where(F.col("flags").isNotNull())
    labelled = edit_features(archive).withColumn("label", F.col("flags.is_bot_edit").cast("double"))
    model = train_bot_classifier(labelled)
    model_path = model_path or work_dir(spark, "bot-model")
    model.write().overwrite().save(model_path)
    return model, model_path


def bot_edit_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every ok edit of the feed with a model trained on the archive only."""
    _, saved = train_archive_bot_model(spark, tables_dir, model_path)
    model = PipelineModel.load(saved)
    scored = score_bot_edits(model, _featured_feed(spark, tables_dir))
    return scored.select("partition", "offset", "bot_score", "predicted")


def archive_feed_handover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, where the archive ends and the live feed begins.

    ``unseen_offsets`` counts offsets strictly between the archive's last and
    the feed's first offset (negative when the two ranges overlap);
    ``shared_offsets`` counts offsets present in both; ``handover_ms`` is the
    time from the last archived message to the first feed message. Either
    side may be missing for a partition.
    """
    archive = archive_edits(edit_archive(spark, tables_dir), ["timestamp"])
    feed = feed_messages(spark, tables_dir).select("partition", "offset", "timestamp").distinct()
    archive_ends = archive.groupBy("partition").agg(
        F.max("offset").alias("archive_last_offset"), F.max("timestamp").alias("archive_last_timestamp")
    )
    feed_starts = feed.groupBy("partition").agg(
        F.min("offset").alias("feed_first_offset"), F.min("timestamp").alias("feed_first_timestamp")
    )
    shared = (
        archive.select("partition", "offset")
        .join(feed.select("partition", "offset").distinct(), ["partition", "offset"], "left_semi")
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("shared_offsets"))
    )
    ends = archive_ends.join(feed_starts, "partition", "full").join(shared, "partition", "left")
    return ends.select(
        "partition",
        "archive_last_offset",
        "feed_first_offset",
        (F.col("feed_first_offset") - F.col("archive_last_offset") - 1).alias("unseen_offsets"),
        F.coalesce("shared_offsets", F.lit(0).cast("bigint")).alias("shared_offsets"),
        "archive_last_timestamp",
        "feed_first_timestamp",
        F.floor(
            (F.unix_micros("feed_first_timestamp") - F.unix_micros("archive_last_timestamp")) / 1000
        ).cast("bigint").alias("handover_ms"),
    )
