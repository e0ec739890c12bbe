"""Connected components by minimum-label propagation with pointer jumping.

Each node starts with the smallest id among itself and its neighbours.  A
round propagates labels one hop along every edge (join + ``min``) and then
jumps each label to its label's label, which roughly halves chain lengths per
round.  Labels only decrease and always name a node of the same component, so
the rounds end, and only when every node carries its component's smallest id.

Each label carries the one it replaced, so finding out whether a round changed
anything is a filter over its result.  The edges are checkpointed once and the
labels every round into the cluster's checkpoint folder, so rounds never
recompute the edge pipeline and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node that appears in ``edges(src, dst)``; label = smallest id of its component."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # Every round joins against the edges; materialise them once so the rounds do not
    # re-run whatever produced them (the checkpoint lives in the shared checkpoint folder).
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(F.min(F.least("dst", "src")).alias("label")).checkpoint()
    while True:
        hop = both.join(labels.select(F.col("node").alias("src"), "label"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("label").alias("hop"))
        step = labels.join(hop, "node").select("node", F.least("label", "hop").alias("label"), F.col("label").alias("old"))
        jumps = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = step.join(jumps, "label").select("node", F.least("label", "further").alias("label"), "old").checkpoint()
        if new.where(F.col("label") != F.col("old")).isEmpty():
            return new.select("node", "label")
        labels = new.select("node", "label")
