"""Find the most similar known BOM for each incoming BOM by comparing their sets of pairs.

This is an exact similarity search. Identical sets are deduplicated first. Each side is hashed into buckets,
and each combination of an incoming and a known bucket forms a tile of bounded size, which returns only the
best match per incoming set. This avoids materializing a row for every two sets that merely share standard
parts, as the number of such candidates grows quadratically with the input.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.functions.aggregates import set_fingerprint
from bomlens.functions.labels import is_incoming
from bomlens.operators.baskets import assign_item_ids
from bomlens.operators.groups import deduplicate_with_salt
from bomlens.operators.joins import lookup
from bomlens.schemas import PAIR_KEYS
from bomlens.settings import require_fraction
from bomlens.tasks import map_groups
from bomlens.workspace import materialize

_BOM_KEYS = ["source_file", "is_incoming"]
_MATCH_SCHEMA = "set_id long, closest_file string, shared_pairs long, similarity double"
# Target total number of set members on each side of a tile.
_GROUP_MEMBERS = 4_000_000
# Tolerance applied to filter bounds so that floating-point rounding never prunes a valid match.
_EPSILON = 1e-6


def find_closest_known_boms(lines: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Return the closest historical BOM for each incoming file by Jaccard similarity.

    Each row has `source_file`, `pair_count`, `closest_file`, `shared_pairs` and `similarity`. The last three
    are null if no match reaches `min_similarity`. Ties are broken by file name in ascending order.
    """
    require_fraction("the minimum similarity", min_similarity)
    labeled_pairs = lines.select(
        "source_file", is_incoming().alias("is_incoming"), *PAIR_KEYS
    )
    members = materialize(deduplicate_with_salt(labeled_pairs, _BOM_KEYS), "members")
    boms = materialize(
        members.groupBy(*_BOM_KEYS).agg(
            F.count("*").alias("size"), set_fingerprint(*PAIR_KEYS).alias("set")
        ),
        "boms",
    )
    distinct_sets = boms.groupBy("is_incoming", "set", "size").agg(
        F.min("source_file").alias("source_file")
    )
    sets = materialize(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id()), "sets"
    )

    tile_matches = _find_best_matches_per_tile(
        _with_items(sets, members), min_similarity
    )
    best_match_expr = F.min(
        F.struct(-F.col("similarity"), "closest_file", "shared_pairs", "similarity")
    ).alias("best")
    best_matches = (
        tile_matches.groupBy("set_id")
        .agg(best_match_expr)
        .join(sets.select("set_id", "set"), "set_id")
    )
    return lookup(boms.filter("is_incoming"), best_matches, ["set"], "left").selectExpr(
        "source_file",
        "size AS pair_count",
        "best.closest_file",
        "best.shared_pairs",
        "best.similarity",
    )


def _with_items(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Add `items`, the sorted IDs of each set's pairs that occur in both incoming and known BOMs.

    Sets with no such pairs are dropped.
    """
    pair_flags = members.groupBy(*PAIR_KEYS).agg(
        (F.min("is_incoming") != F.max("is_incoming")).alias("both")
    )
    members_with_ids = lookup(
        members, assign_item_ids(pair_flags.filter("both").drop("both")), PAIR_KEYS
    )
    item_lists = (
        members_with_ids.repartition(*_BOM_KEYS)
        .groupBy(*_BOM_KEYS)
        .agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    )
    return materialize(item_lists.join(sets.drop("set"), _BOM_KEYS), "held")


def _find_best_matches_per_tile(
    item_sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best match, if any, for each incoming `set_id` in each bucket of known sets."""

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, min_similarity)

    item_counts_by_side = dict(
        item_sets.groupBy("is_incoming").agg(F.sum(F.size("items"))).collect()
    )
    grid_cols = item_counts_by_side.get(False, 0) // _GROUP_MEMBERS + 1
    parallelism = item_sets.sparkSession.sparkContext.defaultParallelism
    grid_rows = max(
        item_counts_by_side.get(True, 0) // _GROUP_MEMBERS + 1, parallelism // grid_cols
    )
    row_idx, col_idx = (
        F.pmod(F.xxhash64("set_id"), F.lit(num_buckets)).cast("int")
        for num_buckets in (grid_rows, grid_cols)
    )
    row_tiles = F.sequence(row_idx * grid_cols, (row_idx + 1) * grid_cols - 1)
    col_tiles = F.sequence(col_idx, F.lit(grid_rows * grid_cols - 1), F.lit(grid_cols))
    replicated_sets = item_sets.withColumn(
        "tile", F.explode(F.when(F.col("is_incoming"), row_tiles).otherwise(col_tiles))
    )
    return map_groups(
        replicated_sets.repartitionById(grid_rows * grid_cols, "tile"),
        ["tile"],
        search,
        _MATCH_SCHEMA,
    )


def _search_tile(tile: pa.Table, min_similarity: float) -> pa.Table:
    """Find the best known set for each incoming set using count-based prefix filtering (Wang, Li and Feng, 2012).

    Items are sorted by ascending frequency. If two sets share n items, the first k shared items must precede
    the last n - k items of each set, so only these prefixes are probed. The few candidates with at least k hits
    are then verified against the full sets.
    """
    tile = tile.sort_by("source_file")
    sizes = tile["size"].to_numpy()
    incoming_mask = tile["is_incoming"].to_numpy()
    item_counts = pc.list_value_length(tile["items"]).to_numpy().astype(np.int64)
    set_indices = np.repeat(np.arange(len(tile)), item_counts)
    end_offsets = np.cumsum(item_counts)
    items = _reindex_by_frequency(
        pc.list_flatten(tile["items"]).combine_chunks(), set_indices
    )
    # Two sets meet the similarity threshold only if their overlap is at least the sum of their overlap terms.
    overlap_factor = min_similarity / (1 + min_similarity)
    overlap_terms = overlap_factor * sizes
    suffix_lengths = end_offsets[set_indices] - np.arange(len(items))
    min_hits_by_set = np.clip(
        np.ceil(min_similarity * sizes - _EPSILON), 1, 2 + overlap_terms // 3
    ).astype(np.int64)
    slack = suffix_lengths - overlap_terms[set_indices] + _EPSILON

    indexed_positions = np.flatnonzero(
        ~incoming_mask[set_indices]
        & (slack >= (overlap_terms * min_similarity * 2 / 3 - 1)[set_indices])
    )
    key_stride = int(sizes.max()) + 1
    keys = items[indexed_positions] * key_stride + sizes[set_indices[indexed_positions]]
    order = np.argsort(keys)
    keys = keys[order]
    postings = set_indices[indexed_positions[order]].astype(np.int32)
    posting_slack = slack[indexed_positions[order]]

    matches = []
    in_probe = np.zeros(items.max() + 1, bool)
    for probe in np.flatnonzero(
        incoming_mask & (item_counts / sizes >= min_similarity)
    ).tolist():
        probe_slice = slice(end_offsets[probe] - item_counts[probe], end_offsets[probe])
        size = sizes[probe]
        min_hits = min_hits_by_set[probe]
        max_sizes = np.minimum(
            (slack[probe_slice] + min_hits - 1) / overlap_factor,
            min(size / min_similarity + _EPSILON, key_stride - 1),
        )
        min_size = math.ceil(min_similarity * size - _EPSILON)
        prefix_keys = items[probe_slice][max_sizes >= min_size] * key_stride
        starts = keys.searchsorted(prefix_keys + min_size).tolist()
        stops = keys.searchsorted(
            prefix_keys + max_sizes[: len(prefix_keys)].astype(np.int64), "right"
        ).tolist()
        min_slack = overlap_terms[probe] - min_hits + 1
        posting_lists = [
            postings[start:stop][posting_slack[start:stop] >= min_slack]
            for start, stop in zip(starts, stops)
            if start < stop
        ]
        if len(posting_lists) < min_hits:
            continue
        hits = np.sort(np.concatenate(posting_lists))
        shifted_hits = hits[min_hits - 1 :]
        candidates = np.unique(shifted_hits[shifted_hits == hits[: len(shifted_hits)]])
        if not len(candidates):
            continue
        candidate_lengths = item_counts[candidates]
        candidate_ends = np.cumsum(candidate_lengths)
        candidate_items = items[
            np.repeat(end_offsets[candidates] - candidate_ends, candidate_lengths)
            + np.arange(candidate_ends[-1])
        ]
        in_probe[items[probe_slice]] = True
        overlaps = np.add.reduceat(
            in_probe[candidate_items],
            candidate_ends - candidate_lengths,
            dtype=np.int64,
        )
        in_probe[items[probe_slice]] = False
        best_idx = np.argmax(overlaps / (size + sizes[candidates] - overlaps))
        matches.append((probe, candidates[best_idx], overlaps[best_idx]))

    probe_indices, match_indices, overlaps = (
        np.array(matches, np.int64).reshape(-1, 3).T
    )
    similarity = overlaps / (sizes[probe_indices] + sizes[match_indices] - overlaps)
    id_columns = {
        "set_id": tile["set_id"].take(probe_indices),
        "closest_file": tile["source_file"].take(match_indices),
    }
    return pa.table(
        {**id_columns, "shared_pairs": overlaps, "similarity": similarity}
    ).filter(similarity >= min_similarity)


def _reindex_by_frequency(ids: pa.Array, set_indices: np.ndarray) -> np.ndarray:
    """Replace item IDs with their frequency ranks, rarest first, and sort them within each set's contiguous slice."""
    codes = ids.dictionary_encode().indices.to_numpy()
    ranks = np.argsort(np.argsort(np.bincount(codes)))
    return np.sort(set_indices * len(ranks) + ranks[codes]) % len(ranks)
