"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestscope.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Each round gives every node the smallest label next to it and then that
    label's own label, so distances halve.  A round is written before the next
    one begins.
    """
    edges = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(edges.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = (edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("next"))
        jumps = labels.select(F.col("node").alias("at"), F.col("component").alias("beyond"))
        moved = stored(lower.join(jumps, F.col("next") == F.col("at")).select(
            "node", "was", F.least("next", "beyond").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("was") != F.col("component")).isEmpty():
            return labels
