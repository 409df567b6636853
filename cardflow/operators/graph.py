"""Connected components of a bipartite graph by min-label propagation.

Nodes of one side (e.g. clients) are linked through nodes of the other side
(e.g. cards). Labels flow left -> right -> left as minima over edges, so no
pair of left nodes sharing a right node is ever materialised: a card with a
million clients costs a million edge rows, not a trillion pairs. Minima are
partial aggregations, so a hot right node does not concentrate in one task.
Each round also jumps labels one step (a node takes its label's label),
which shortens long chains. Lineage is cut with ``checkpoint()`` under the
session's shared checkpoint folder every few rounds.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.session import ensure_checkpoint_dir


def bipartite_components(
    edges: DataFrame,
    left: str,
    right: str,
    checkpoint_every: int = 3,
) -> DataFrame:
    """(``left``, component) where component is the smallest left id connected to it.

    ``edges`` holds (left, right) pairs with no NULLs. Left nodes absent from
    ``edges`` are not returned.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct().checkpoint()
    labels = e.select("l").distinct().withColumn("label", F.col("l"))
    for i in itertools.count():
        right_labels = e.join(labels, "l").groupBy("r").agg(F.min("label").alias("rlabel"))
        from_right = e.join(right_labels, "r").groupBy("l").agg(F.min("rlabel").alias("cand"))
        step = labels.join(from_right, "l", "left").select(
            "l", F.least("label", F.coalesce("cand", "label")).alias("label")
        )
        # Pointer jumping: take the label of the node named by the label.
        hop = step.select(F.col("l").alias("label"), F.col("label").alias("hop"))
        jumped = step.join(hop, "label", "left").select(
            "l", F.least("label", F.coalesce("hop", "label")).alias("label")
        )
        jumped = jumped.checkpoint() if (i + 1) % checkpoint_every == 0 else jumped.cache()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "l").where(F.col("label") != F.col("old")).count()
        labels.unpersist()
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("l").alias(left), F.col("label").alias("component"))
