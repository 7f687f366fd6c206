"""Connected components of a large undirected graph with DataFrame joins.

Alternates the *large-star* and *small-star* rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), which converge in O(log² n) rounds
whatever the graph's diameter, instead of one round per hop as plain label
propagation needs. Each round is a grouped minimum plus a join on the node, and both
shuffle on the node id; map-side partial aggregation keeps a node with millions of
neighbours from pinning one task. Every round is checkpointed to the session's shared
checkpoint folder so lineage stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(smallest, "u")
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = oriented.join(smallest, "u")
    out = linked.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    heads = smallest.select("u", F.col("m").alias("v"))
    return out.unionByName(heads).distinct()


def _settled(edges: DataFrame) -> bool:
    """True when every edge points from a node to its component's least node."""
    heads = edges.select(F.col("v").alias("u")).distinct()
    chained = edges.join(heads, "u", "left_semi").limit(1).count()
    if chained:
        return False
    return edges.groupBy("u").count().filter(F.col("count") > 1).limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Map every node of ``edges`` (columns u, v of one orderable type) to its component.

    Returns (node, component) where component is the least node of the component.
    Self-loops are allowed and keep a node in the output.
    """
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    current = edges.filter(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _settled(current):
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (nodes.join(labels, "node", "left")
                 .select("node", F.coalesce("component", "node").alias("component")))
