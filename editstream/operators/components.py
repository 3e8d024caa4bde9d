"""Connected components of a bipartite graph, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editstream.session import checkpoint_root


def bipartite_components(pairs: DataFrame, *, node: str, via: str) -> DataFrame:
    """Components of ``node`` values linked through shared ``via`` values.

    ``pairs`` holds ``(node, via)`` rows. Two nodes are linked when they share
    a ``via`` value; no pair list within a ``via`` group is ever built. Each
    round gives every ``via`` value the least label of its nodes and every
    node the least label of its ``via`` values, then lets each label jump to
    its own label's label. Labels only fall, so the loop ends when a round
    changes none; each round's labels are checkpointed to the shared
    checkpoint folder to cut the lineage.

    Output: ``node, component`` where ``component`` is the least node of the
    component.
    """
    checkpoint_root(pairs.sparkSession)
    edges = pairs.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct()
    edges = edges.checkpoint()
    labels = edges.select("n").distinct().select("n", F.col("n").alias("label")).checkpoint()
    while True:
        via_label = edges.join(labels, "n").groupBy("v").agg(F.min("label").alias("vl"))
        offered = edges.join(via_label, "v").groupBy("n").agg(F.min("vl").alias("offer"))
        stepped = labels.join(offered, "n", "left").select(
            "n", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        # Pointer jumping: a node may take the label of the node it points at.
        target = stepped.select(F.col("n").alias("t"), F.col("label").alias("tl"))
        jumped = stepped.join(target, stepped["label"] == target["t"], "left").select(
            "n", F.least("label", F.coalesce("tl", "label")).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = (
            jumped.alias("new")
            .join(labels.alias("old"), "n")
            .where(F.col("new.label") != F.col("old.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
