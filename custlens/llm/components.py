"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.shared import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each round takes the smallest label among a node's neighbours and then the label of that label, so chains
    shorten by half or better. Rounds only join and take minima: a hub's edges are pre-aggregated on the map
    side and never meet in one task. Joins are merge joins, as tables broadcast round after round would pile up in the driver's memory. Null ends and loops are ignored, repeated edges count once; no edges give no rows.
    """
    pairs = edges.select("a", "b").where("a <> b")
    both = checkpointed(pairs.union(pairs.select("b", "a")).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component")))
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        hop = labels.join(near.hint("merge"), "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        up = labels.select(F.col("node").alias("new"), F.col("component").alias("top"))
        labelled = checkpointed(hop.join(up.hint("merge"), "new").select("node", "old", F.least("new", "top").alias("component")))
        labels = labelled.select("node", "component")
        if labelled.where("old <> component").isEmpty():
            return labels
