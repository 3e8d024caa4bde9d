"""A bot-edit classifier trained on behaviour, not on flags.

Features describe the edit itself (size, summary, title namespace, the user
name's shape) and the user's activity in the same data set (share of edits,
edits per active window, largest burst, distinct pages). Flag text, flags,
the raw line and the diff link reveal the label and are never used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editstream.functions.addresses import is_ip_address
from editstream.operators.windows import tumbling_start

FEATURES = [
    "name_says_bot",
    "name_is_address",
    "name_has_digits",
    "name_length",
    "diff_bytes",
    "abs_log_bytes",
    "summary_length",
    "summary_empty",
    "title_has_namespace",
    "title_is_user_page",
    "title_is_category",
    "title_is_file",
    "title_is_template",
    "title_is_special",
    "user_log_share",
    "user_edits_per_window",
    "user_max_window",
    "user_pages_per_edit",
    "user_mean_abs_log_bytes",
    "same_window_edits",
]


def edit_features(edits: DataFrame) -> DataFrame:
    """Add the feature columns to edits with ``user_name, title, summary, diff_bytes, timestamp``.

    User-level features are aggregates over the user's edits in ``edits``
    (one shuffle by user, partial on the map side) joined back by user.
    """
    name = F.coalesce(F.col("user_name"), F.lit(""))
    title = F.coalesce(F.col("title"), F.lit(""))
    summary = F.coalesce(F.col("summary"), F.lit(""))
    d = F.coalesce(F.col("diff_bytes"), F.lit(0)).cast("double")
    base = edits.select(
        "*",
        F.lower(name).endswith("bot").cast("double").alias("name_says_bot"),
        is_ip_address(name).cast("double").alias("name_is_address"),
        name.rlike("[0-9]").cast("double").alias("name_has_digits"),
        F.length(name).cast("double").alias("name_length"),
        d.alias("diff_bytes_d"),
        F.log1p(F.abs(d)).alias("abs_log_bytes"),
        F.length(summary).cast("double").alias("summary_length"),
        (F.length(summary) == 0).cast("double").alias("summary_empty"),
        title.contains(":").cast("double").alias("title_has_namespace"),
        title.startswith("User:").cast("double").alias("title_is_user_page"),
        title.startswith("Category:").cast("double").alias("title_is_category"),
        title.startswith("File:").cast("double").alias("title_is_file"),
        title.startswith("Template:").cast("double").alias("title_is_template"),
        title.startswith("Special:").cast("double").alias("title_is_special"),
        tumbling_start(F.col("timestamp"), 5).alias("_window"),
    )
    per_window = base.groupBy("user_name", "_window").agg(F.count(F.lit(1)).alias("same_window_edits"))
    per_user = per_window.groupBy("user_name").agg(
        F.sum("same_window_edits").alias("_edits"),
        F.count(F.lit(1)).alias("_windows"),
        F.max("same_window_edits").cast("double").alias("user_max_window"),
    )
    user_pages = base.groupBy("user_name").agg(
        F.approx_count_distinct("title").alias("_pages"), F.avg("abs_log_bytes").alias("user_mean_abs_log_bytes")
    )
    # The number of edits is one scalar, taken with a small action.
    all_edits = edits.count()
    users = (
        per_user.join(user_pages, "user_name")
        .select(
            "user_name",
            F.log(F.col("_edits") / F.lit(max(all_edits, 1))).alias("user_log_share"),
            (F.col("_edits") / F.col("_windows")).alias("user_edits_per_window"),
            "user_max_window",
            (F.col("_pages") / F.col("_edits")).alias("user_pages_per_edit"),
            "user_mean_abs_log_bytes",
        )
    )
    # Users meet their windows first: the edits are then joined once, by user and
    # window, so that a user with very many edits is spread over the tasks.
    windows = per_window.join(users, "user_name")
    featured = base.join(windows, ["user_name", "_window"], "left")
    return featured.withColumn("diff_bytes", F.col("diff_bytes_d")).withColumn(
        "same_window_edits", F.col("same_window_edits").cast("double")
    ).drop("diff_bytes_d", "_window")


def train_bot_classifier(labelled: DataFrame, label: str = "label", seed: int = 7) -> PipelineModel:
    """Fit gradient-boosted trees on featured edits with a 0/1 ``label``."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    model = GBTClassifier(labelCol=label, featuresCol="features", maxIter=40, maxDepth=5, seed=seed)
    return Pipeline(stages=[assembler, model]).fit(labelled)


def score_bot_edits(model: PipelineModel, featured: DataFrame) -> DataFrame:
    """Add ``bot_score`` in [0, 1] and ``predicted``."""
    scored = model.transform(featured)
    p = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("bot_score", p).withColumn("predicted", F.col("prediction") == 1.0)
