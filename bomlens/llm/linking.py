"""Cluster items that share hash buckets into verified groups, without materialising each bucket's pairs.

The first pass compares every item with the pivot (the minimum node id) of each of its buckets. This takes linear
time and resolves a bucket of mutually similar items regardless of its size. The second pass compares items
outside the largest component with all other items in those buckets. Any two items in a bucket are therefore
either compared or already connected, so the groups match those of an all-pairs comparison. Callers that can
identify singletons (items provably similar to no other) can exclude them from the second pass.

Both passes compare the probes of a comparison group (the `arena` column) with its members. Each group is split
into bounded-size tiles distributed across the cluster, and each tile returns a spanning forest, not every edge.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.functions.aggregates import max_by_weight
from bomlens.llm.arrays import chunks, run_bounds
from bomlens.llm.components import connected_components
from bomlens.llm.storage import store
from bomlens.operators.groups import repartition_evenly
from bomlens.operators.joins import lookup
from bomlens.tasks import Batches, map_batches

TILE_BYTES_SETTING = "spark.bomlens.llm.tileBytes"
_DEFAULT_TILE_BYTES = 2 << 20
# Per-item overhead added to the text size, so the number of items in a tile is also bounded.
_ITEM_BYTES = 2048


class SimilarityVerifier(Protocol):
    """Checks similarity between the texts in a batch of tiles. Texts are referenced by index."""

    def candidates(self, probes: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the probe-member pairs that may be similar."""

    def confirm(self, probe: int, member: int) -> bool:
        """Return whether a candidate pair is similar."""


VerifierFactory = Callable[[pa.Array], SimilarityVerifier]
Transform = Callable[[DataFrame], DataFrame]


def get_tile_bytes(spark: SparkSession) -> int:
    """Return the approximate number of text bytes on each side of a tile."""
    return int(spark.conf.get(TILE_BYTES_SETTING, str(_DEFAULT_TILE_BYTES)))


def link_groups(
    items: DataFrame,
    fetch_texts: Transform,
    judge: VerifierFactory,
    find_singletons: Transform | None = None,
) -> DataFrame:
    """Return each linked `node` with its `first` and its `leader`, the minimum `first` in its component.

    `items` is a materialised table with a unique `node`, a sortable `first`, the text's `size` and its `buckets`.
    `fetch_texts` takes `node` and `first` for the items that share a bucket, and returns `node` and `text`.
    `find_singletons` takes a subset of those rows, and returns each `node` that cannot match another in the subset.
    """
    neighbours = _find_bucket_neighbours(items)
    first_occurrences = store(
        items.select("node", "first").join(
            neighbours.select("node").distinct(), "node"
        ),
        "origins",
    )
    texts = store(fetch_texts(first_occurrences), "candidates")

    is_pivot = F.col("node") == F.col("pivot")
    pivot_assignments = neighbours.select(
        F.col("pivot").alias("arena"), "node", "size", is_pivot.alias("probe")
    )
    pivot_components = _compare(
        pivot_assignments.withColumn("component", F.col("node")), texts, judge
    )
    assignments = _assign_comparison_groups(
        neighbours.filter(F.col("crowded") & ~is_pivot), pivot_components
    )
    merged = _compare(
        (
            _drop_singletons(assignments, texts, find_singletons)
            if find_singletons
            else assignments
        ),
        texts,
        judge,
    )

    remapped = pivot_components.join(
        merged.toDF("component", "merged"), "component", "left"
    )
    components = remapped.select(
        "node", F.coalesce("merged", "component").alias("component")
    ).union(merged)
    return with_representatives(components, first_occurrences)


def with_representatives(
    components: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return every `node`, including component roots, with its `first` and its component's minimum as `leader`."""
    members = components.select(
        F.explode(F.array("node", "component")).alias("node"), "component"
    ).distinct()
    members = store(members.join(first_occurrences, "node"), "members")
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return lookup(members, representatives, ["component"]).select(
        "node", "first", "leader"
    )


def _find_bucket_neighbours(items: DataFrame) -> DataFrame:
    """Pair each `pivot` with every `node` in its buckets. `crowded` is true if any such bucket has over two items."""
    entries = items.select("node", "size", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("count")
    )
    # Shared buckets are distinct and far fewer than the entries, so use a hash join to avoid sorting the entries.
    shared_entries = entries.join(
        store(buckets.filter("count > 1"), "buckets").hint("shuffle_hash"), "bucket"
    )
    return store(
        shared_entries.groupBy("pivot", "node", "size").agg(
            (F.max("count") > 2).alias("crowded")
        ),
        "neighbours",
    )


def _assign_comparison_groups(
    neighbours: DataFrame, components: DataFrame
) -> DataFrame:
    """Group each pivot's neighbours under their most common component, marking nodes outside it as probes.

    A large component is thus shuffled once, not once per band, and an outlier pivot can't cause a self-comparison.
    """
    labelled = neighbours.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_counts = labelled.groupBy("pivot", "component").count()
    comparison_groups = component_counts.groupBy("pivot").agg(
        max_by_weight("component", "count").alias("arena")
    )
    assignments = lookup(labelled, comparison_groups, ["pivot"]).select(
        "arena", "node", "size", "component"
    )
    return store(
        assignments.distinct().withColumn(
            "probe", F.col("component") != F.col("arena")
        ),
        "arenas",
    )


def _drop_singletons(
    seats: DataFrame, texts: DataFrame, find_singletons: Transform
) -> DataFrame:
    """Drop comparison groups without a probe, which have nothing left to compare, then drop singletons from the rest."""
    unresolved = store(
        lookup(seats, seats.filter("probe").select("arena").distinct(), ["arena"]),
        "unsettled",
    )
    singletons = find_singletons(
        texts.join(unresolved.select("node"), "node", "left_semi")
    )
    return store(unresolved.join(singletons, "node", "left_anti"), "arenas")


def _compare(seats: DataFrame, texts: DataFrame, judge: VerifierFactory) -> DataFrame:
    """Compare each `probe` with every `node` in its comparison group, and return the resulting component merges."""

    def link_tiles(batches: Batches) -> Batches:
        for tiles in _rebatch_by_tile(batches):
            old_labels = tiles["component"].to_numpy()
            new_labels = _find_min_component_in_tile(tiles, judge(tiles["text"]))
            yield pa.record_batch({"node": old_labels, "parent": new_labels}).filter(
                old_labels != new_labels
            )

    tiled_texts = repartition_evenly(
        _tiles(seats).join(texts, "node"), "tile"
    ).sortWithinPartitions("tile", "node")
    edges = map_batches(tiled_texts, link_tiles, "node long, parent long")
    return connected_components(store(edges, "links"))


def _tiles(seats: DataFrame) -> DataFrame:
    """Split each comparison group into a tile grid, replicating each probe across a row and each node down a column."""
    tile_fraction = F.least(
        (F.col("size") + _ITEM_BYTES) / get_tile_bytes(seats.sparkSession), F.lit(1.0)
    )
    grids = seats.groupBy("arena").agg(
        F.ceil(F.sum(F.when(F.col("probe"), tile_fraction))).alias("rows"),
        F.ceil(F.sum(tile_fraction)).alias("columns"),
        F.count("*").alias("count"),
    )
    node_row = F.pmod(F.xxhash64("node"), "rows")
    node_column = F.pmod(F.xxhash64("node", "arena"), "columns")

    def build_cells(
        count_column: str, to_cell: Callable[[Column], tuple[Column, Column]]
    ) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.col(count_column) - 1),
            lambda index: F.array(*to_cell(index)),
        )

    column_cells = build_cells("rows", lambda row: (row, node_column))
    row_cells = F.filter(
        build_cells("columns", lambda column: (node_row, column)),
        lambda cell: cell[1] != node_column,
    )
    return (
        lookup(seats, grids.filter("rows > 0 AND count > 1"), ["arena"])
        .withColumn(
            "cell",
            F.explode(
                F.when(F.col("probe"), F.concat(column_cells, row_cells)).otherwise(
                    column_cells
                )
            ),
        )
        .select(
            F.xxhash64("arena", "cell").alias("tile"),
            "node",
            "component",
            (F.col("probe") & (F.col("cell")[0] == node_row)).alias("probe"),
            (F.col("cell")[1] == node_column).alias("member"),
        )
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch rows sorted by tile so that no tile spans batches. Most tiles are too small for a batch of their own."""
    remainder = None
    for chunk in chunks(batches):
        rows = pa.concat_batches([remainder, chunk]) if remainder else chunk
        if last_tile_start := run_bounds(rows["tile"].to_numpy())[-2]:
            yield rows.slice(0, last_tile_start)
        remainder = rows.slice(last_tile_start)
    if remainder:
        yield remainder


def _find_min_component_in_tile(
    tiles: pa.RecordBatch, judge: SimilarityVerifier
) -> np.ndarray:
    """Return each row's minimum reachable component id within its tile. Already connected pairs skip confirmation."""
    is_probe, is_member = (
        tiles[name].to_numpy(zero_copy_only=False) for name in ("probe", "member")
    )
    labels = tiles["component"].to_numpy().copy()
    for start, stop in pairwise(run_bounds(tiles["tile"].to_numpy())):
        probes, members = (
            start + np.flatnonzero(mask[start:stop]) for mask in (is_probe, is_member)
        )
        tile_labels = labels[start:stop]
        for probe, is_candidate in zip(probes, judge.candidates(probes, members)):
            candidates = members[is_candidate]
            for candidate in candidates[labels[candidates] != labels[probe]]:
                if labels[candidate] != labels[probe] and judge.confirm(
                    probe, candidate
                ):
                    low, high = sorted((labels[probe], labels[candidate]))
                    tile_labels[tile_labels == high] = low
    return labels
