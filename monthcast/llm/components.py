"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``.

    ``component`` is the smallest node reached.  Each round a node takes the
    smallest label among its neighbours and then that label's own label,
    which halves long chains.  Nodes with very many edges are added up
    within the tasks first.  Every round is written to the shared folder.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), "component-edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")), "component-labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        following = stored(lower.join(jump, "via").select(
            "node", "old", F.least("via", "far").alias("component")), "component-labels")
        labels = following.select("node", "component")
        if following.where("component != old").isEmpty():
            return labels
