"""Find connected components in an undirected graph of items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.operators.joins import lookup
from bomlens.schemas import LONG, create_empty_df, schema_of
from bomlens.workspace import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions: unchanged, and with `item_a` and `item_b` swapped."""
    reversed_edge = F.struct(
        F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b")
    )
    value_cols = [name for name in edges.columns if name not in ("item_a", "item_b")]
    return edges.select(
        F.inline(F.array(F.struct("item_a", "item_b"), reversed_edge)), *value_cols
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `item_id` in the materialized `edges` (`item_a`, `item_b`) to its connected component's `group_id`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every vertex to the
    one with the lowest hash among itself and its neighbours. This is expected to remove a constant fraction
    of the vertices, so long chains converge in a logarithmic number of iterations and cliques in one.
    """
    edges = edges.select("item_a", "item_b")
    mappings = []
    while not edges.isEmpty():
        hashed_endpoints = [
            F.struct(
                F.xxhash64(endpoint, F.lit(len(mappings))).alias("draw"),
                F.col(endpoint).alias("item"),
            )
            for endpoint in edges.columns
        ]
        mapping = (
            symmetrize_edges(edges)
            .groupBy("item_a")
            .agg(F.min(F.least(*hashed_endpoints))["item"])
        )
        mappings.append(materialize(mapping.toDF("item_id", "group_id"), "merges"))
        edges = materialize(_contract_edges(edges, mappings[-1]), "links")

    groups = create_empty_df(edges.sparkSession, schema_of(item_id=LONG, group_id=LONG))
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping, groups.toDF("group_id", "final_id"), ["group_id"], "left"
        )
        groups = resolved.select(
            "item_id", F.coalesce("final_id", "group_id").alias("group_id")
        )
    return groups


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = lookup(edges, mapping.toDF("item_a", "one"), ["item_a"])
    remapped = lookup(remapped, mapping.toDF("item_b", "other"), ["item_b"]).filter(
        F.col("one") != F.col("other")
    )
    endpoints = F.least("one", "other").alias("item_a"), F.greatest(
        "one", "other"
    ).alias("item_b")
    return remapped.select(*endpoints).distinct()
