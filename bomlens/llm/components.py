"""Connected components for graphs made up mostly of small stars, such as graphs of duplicate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.llm.storage import store
from bomlens.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the materialised `edges` to its `component`, the smallest reachable node. Roots are omitted.

    Each edge points from a `node` to a smaller `parent`. In each iteration, the edge to a node's smallest parent
    is shortcut to the grandparent, and its other edges are rewired to connect the parents of their endpoints
    (Liu and Tarjan, 2019). The edge count never grows, stars need one iteration, and paths halve with each.
    """
    while True:
        parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        joined = lookup(
            lookup(edges, parents, ["node"]),
            parents.toDF("parent", "grandparent"),
            ["parent"],
            "left",
        )
        src = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
            F.col("lowest")
        )
        dst = F.coalesce("grandparent", "parent")
        changed = (src != F.col("node")) | (dst != F.col("parent"))
        endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias(
            "parent"
        )
        next_edges = store(
            joined.filter(src != dst)
            .groupBy(*endpoints)
            .agg(F.max(changed).alias("moved")),
            "links",
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges.toDF("node", "component")
