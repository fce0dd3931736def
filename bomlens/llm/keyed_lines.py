"""Link similar lines that share a blocking key, without shuffling a copy of each line per key.

Each line is shuffled with its list of buckets, in a group of lines of similar length. When groups are joined,
each probe line (`guests`) is compared with the build lines (`hosts`) in its buckets. Candidate pairs are
materialised only inside the task, one batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.llm.arrays import (
    distinct,
    list_array,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_bounds,
)
from bomlens.llm.edit_bounds import (
    DistanceBound,
    SegmentBound,
    allowed_edits,
    max_match_length,
)
from bomlens.llm.edit_distance import plainly_within_edits, within_edits
from bomlens.llm.forest import SpanningForest
from bomlens.llm.length_groups import (
    GROUP_PAYLOAD_SCHEMA,
    GroupJoin,
    find_last_candidate_groups,
    serialise_group,
    assign_length_groups,
)
from bomlens.llm.linking import get_tile_bytes
from bomlens.llm.storage import store_at
from bomlens.llm.stretches import find_shared_buckets
from bomlens.tasks import map_cogroups
from bomlens.workspace import releasing_working_tables, new_scoped_temp_path

# Few lines in any two groups share a key, so a group can be this many times larger than an all-pairs tile.
_TILES_PER_GROUP = 6
_MIN_GROUP_BYTES = 1 << 20
_LEAST_TURN_BYTES = 64 << 20
# Groups are serialised in this many passes. Each join pass also shuffles about 1 / _NUM_PASSES of the text size.
_NUM_PASSES = 2
# Per-line overhead added to the text size, so that the number of lines in a group is also bounded.
_LINE_BYTES = 64
# A tile with more candidate pairs than this is split across several tasks.
_TASK_PAIRS = 1 << 24
# A probe line with more candidates than this in one bucket samples one of them first, in case they are all similar.
_CROWD = 128
# Pairs plus characters per probe batch, and characters per batch of pairs checked against the distance bound.
_BATCH_SIZE = 1 << 18
_CANDIDATE_BATCH_CHARS = 1 << 20


def link_keyed_lines(lines: DataFrame, blocks: int, similarity: Fraction) -> DataFrame:
    """Return links from `node` to a smaller `parent` that connect all similar lines sharing a substring or block key.

    `lines` is a materialised table with a sequential `node` id, the `text`, its `size` in bytes and its `length`.
    """
    spark = lines.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    # Safe to collect: a text of n characters has fewer than sqrt(2n) distinct line lengths.
    weights = (
        lines.groupBy("length")
        .agg(F.sum(F.col("size") + _LINE_BYTES).alias("weight"))
        .toArrow()
    )
    if not (total_bytes := pc.sum(weights["weight"]).as_py()):
        return lines.select("node", F.col("node").alias("parent"))
    group_bytes = min(
        _TILES_PER_GROUP * get_tile_bytes(spark),
        max(total_bytes // (4 * num_cores), _MIN_GROUP_BYTES),
    )
    grouped = assign_length_groups(lines, weights, group_bytes)
    num_partitions = total_bytes // (_NUM_PASSES * group_bytes) + 1
    paths = [new_scoped_temp_path(spark, "parcels") for _ in range(_NUM_PASSES)]

    def partition_for_pass(df: DataFrame, pass_idx: int) -> DataFrame:
        return df.filter(F.col("group") % _NUM_PASSES == pass_idx).repartition(
            num_partitions, "group"
        )

    with releasing_working_tables():
        texts = grouped.select("group", "node", "length", "text")
        stored_payloads = []
        buckets = find_shared_buckets(
            grouped,
            find_last_candidate_groups(weights, group_bytes, similarity),
            blocks,
            similarity,
        )
        for pass_idx, path in enumerate(paths):
            payloads = map_cogroups(
                partition_for_pass(texts, pass_idx),
                partition_for_pass(buckets, pass_idx),
                ["group"],
                _serialise_with_buckets,
                GROUP_PAYLOAD_SCHEMA,
            )
            stored_payloads.append(store_at(payloads, path))
    group_join = GroupJoin(
        _build_spanning_forest,
        similarity,
        max(total_bytes // _NUM_PASSES, _LEAST_TURN_BYTES),
        _TASK_PAIRS,
    )
    return group_join.links(reduce(lambda acc, df: acc.union(df), stored_payloads))


def _serialise_with_buckets(lines: pa.Table, shared: pa.Table) -> pa.Table:
    """Serialise a group, attaching to each line its list of `buckets` from `find_shared_buckets`."""
    line_idx = pc.index_in(pc.list_flatten(shared["nodes"]), lines["node"]).to_numpy()
    line_order = _low_bits(
        np.sort(line_idx.astype(np.int64) << 32 | np.arange(len(line_idx)))
    )
    bucket_keys = pc.list_flatten(shared["buckets"]).to_numpy()[line_order]
    buckets = list_array(bucket_keys, np.bincount(line_idx, minlength=len(lines)))
    return serialise_group(
        lines.append_column("buckets", buckets),
        pc.sum(shared["pairs"], min_count=0).as_py(),
    )


def _build_spanning_forest(
    hosts: pa.Table, guests: Iterator[pa.Table], similarity: Fraction
) -> pa.Table:
    """Build a spanning forest of a tile's similar lines. Probe lines are compared only with later build lines.

    In a hot bucket, each probe line is first compared with one sampled build line, which resolves a bucket of
    mutually similar lines in linear time. A probe line that is then in the same component as the bucket's middle
    build line is compared only with the build lines outside that component.
    """
    build_positions = hosts["place"].to_numpy()
    index = _BucketIndex(hosts["buckets"])
    forest = SpanningForest(build_positions[-1] + 1)
    segment_bound = SegmentBound(hosts["text"].chunk(0), similarity)
    nodes = np.append(np.zeros(build_positions[0], np.int64), hosts["node"].to_numpy())
    for group in guests:
        probe_positions = group["place"].to_numpy()
        matcher = _BucketMatcher(hosts, group, segment_bound, forest, similarity)
        nodes[probe_positions] = group["node"].to_numpy()
        probe_idx, bucket_idx = index.find(group["buckets"])
        starts, counts = matcher.partners(probe_idx, bucket_idx, index.entries)
        hot_idx = np.flatnonzero(counts > _CROWD)
        hot_probes = probe_idx[hot_idx]
        hot_buckets = bucket_idx[hot_idx]
        sample_idx = (
            starts[hot_idx]
            + mix64((hot_buckets << 32 | hot_probes).view(np.uint64)).view(np.int64)
            % counts[hot_idx]
        )
        matcher.meet(hot_probes, index.entries, sample_idx, np.ones_like(sample_idx))

        entries, remaining_buckets = index.with_strays(
            hot_buckets,
            forest.labels[probe_positions[hot_probes]],
            forest.labels[build_positions[0] :],
        )
        starts[hot_idx], counts[hot_idx] = matcher.partners(
            hot_probes, remaining_buckets, entries
        )
        matcher.meet(probe_idx, entries, starts, counts)
    return forest.links(nodes)


def _low_bits(packed: np.ndarray) -> np.ndarray:
    """Return the low 32 bits: the second element of a packed (bucket, line) entry or (line, line) pair."""
    return packed & 0xFFFFFFFF


class _BucketIndex:
    """Inverted index of the build side, stored as sorted (bucket, line) `entries` with buckets numbered from 0."""

    def __init__(self, buckets: pa.ChunkedArray) -> None:
        self.entries, bucket_keys = self._by_name(buckets)
        self._bounds = np.array(run_bounds(bucket_keys))
        self._names = np.append(bucket_keys[self._bounds[:-1]], np.iinfo(np.int64).max)
        self.entries |= (np.arange(len(self._bounds) - 1) << 32).repeat(
            np.diff(self._bounds)
        )
        self.entries.sort()

    @staticmethod
    def _by_name(buckets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(bucket_keys := pc.list_flatten(buckets).to_numpy())
        return (
            counts_to_run_ids(pc.list_value_length(buckets).to_numpy())[order],
            bucket_keys[order],
        )

    def find(self, buckets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the line index and bucket index for each probe-side bucket that also exists on the build side."""
        line_idx, bucket_keys = self._by_name(buckets)
        bucket_idx = np.searchsorted(self._names, bucket_keys)
        matches = np.flatnonzero(self._names[bucket_idx] == bucket_keys)
        return line_idx[matches], bucket_idx[matches]

    def with_strays(
        self, bucket_idx: np.ndarray, probe_labels: np.ndarray, build_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries extended with residual buckets, and the bucket each probe line still has to search.

        A bucket's middle line is its pivot. Build lines outside the pivot's component form a residual bucket, and
        probe lines already connected to the pivot are redirected to it.
        """

        def get_pivot_labels(buckets: np.ndarray) -> np.ndarray:
            return build_labels[
                _low_bits(
                    self.entries[
                        (self._bounds[buckets] + self._bounds[buckets + 1]) // 2
                    ]
                )
            ]

        is_connected = probe_labels == get_pivot_labels(bucket_idx)
        residual_offset = len(self._names)
        connected_buckets = distinct(bucket_idx[is_connected])
        members = self.entries[
            concat_ranges(
                self._bounds[connected_buckets],
                self._bounds[connected_buckets + 1] - self._bounds[connected_buckets],
            )
        ]
        residual_entries = members[
            build_labels[_low_bits(members)] != get_pivot_labels(members >> 32)
        ]
        return (
            np.append(self.entries, residual_entries + (residual_offset << 32)),
            bucket_idx + residual_offset * is_connected,
        )


class _BucketMatcher:
    """Connects similar build and probe lines in the forest. Each pair is a (build index, probe index)."""

    def __init__(
        self,
        hosts: pa.Table,
        guests: pa.Table,
        segment_bound: SegmentBound,
        forest: SpanningForest,
        similarity: Fraction,
    ) -> None:
        self._pieces = segment_bound
        self._forest = forest
        self._similarity = similarity
        self._hosts = hosts["text"].chunk(0)
        self._guests = guests["text"].chunk(0)
        self._host_places = hosts["place"].to_numpy()
        self._guest_places = guests["place"].to_numpy()
        self._host_lengths = hosts["length"].to_numpy()
        self._guest_lengths = guests["length"].to_numpy()
        self._begin = np.searchsorted(self._host_places, self._guest_places, "right")
        self._end = np.searchsorted(
            self._host_lengths,
            max_match_length(self._guest_lengths, similarity),
            "right",
        )

    def partners(
        self, guest: np.ndarray, bucket_idx: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each probe line and bucket, return the start and count of later build lines short enough to match."""
        starts = np.searchsorted(entries, bucket_idx << 32 | self._begin[guest])
        return (
            starts,
            np.searchsorted(entries, bucket_idx << 32 | self._end[guest]) - starts,
        )

    def meet(
        self,
        guest: np.ndarray,
        entries: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Connect each probe line to the similar build lines in its entry ranges, deduplicating pairs across ranges."""
        range_idx = np.flatnonzero(counts)
        range_idx = _low_bits(np.sort(guest[range_idx] << 32 | range_idx))
        bounds = np.array(run_bounds(guest[range_idx]))
        cumulative_sizes = counts_to_offsets(counts[range_idx])[bounds[1:]] + np.cumsum(
            self._guest_lengths[guest[range_idx[bounds[:-1]]]]
        )
        pending_pairs = np.zeros((2, 0), np.int64)
        for start, stop in pairwise(
            bounds[run_bounds(cumulative_sizes // _BATCH_SIZE)]
        ):
            batch = range_idx[start:stop]
            packed = distinct(
                (guest[batch] << 32).repeat(counts[batch])
                | _low_bits(entries[concat_ranges(starts[batch], counts[batch])])
            )
            pending_pairs = np.hstack(
                (
                    pending_pairs,
                    self._screen(
                        self._apart(np.stack((_low_bits(packed), packed >> 32)))
                    ),
                )
            )
            if self._host_lengths[pending_pairs[0]].sum() >= _CANDIDATE_BATCH_CHARS:
                self._settle(pending_pairs)
                pending_pairs = pending_pairs[:, :0]
        self._settle(pending_pairs)

    def _apart(self, pairs: np.ndarray) -> np.ndarray:
        labels = self._forest.labels
        return pairs.compress(
            labels[self._host_places[pairs[0]]] != labels[self._guest_places[pairs[1]]],
            axis=1,
        )

    def _screen(self, pairs: np.ndarray) -> np.ndarray:
        """Prune pairs by edit distance lower bound, connect those that pass the fast check, and return the rest."""
        probe_idx = distinct(pairs[1])
        min_edits = self._pieces.least_edits(
            pairs[0], self._guests.take(probe_idx), np.searchsorted(probe_idx, pairs[1])
        )
        max_edits = allowed_edits(self._host_lengths[pairs[0]], self._similarity)
        self._confirm(pairs[:, 3 * min_edits <= max_edits], plainly_within_edits)
        return self._apart(pairs[:, min_edits <= max_edits])

    def _settle(self, pairs: np.ndarray) -> None:
        cumulative_chars = np.cumsum(self._host_lengths[pairs[0]])
        for start, stop in pairwise(
            run_bounds(cumulative_chars // (2 * _CANDIDATE_BATCH_CHARS))
        ):
            if (batch := self._apart(pairs[:, start:stop])).size:
                (build_rows, build_idx), (probe_rows, probe_idx) = (
                    np.unique(side, return_inverse=True) for side in batch
                )
                texts = pa.concat_arrays(
                    [self._hosts.take(build_rows), self._guests.take(probe_rows)]
                )
                bound = DistanceBound(texts, self._similarity)
                probe_idx = probe_idx + len(build_rows)
                may_match = bound.possible(build_idx, probe_idx)
                is_exact = bound.is_exact(build_idx, probe_idx)
                self._confirm(batch[:, may_match & is_exact])
                self._confirm(batch[:, may_match & ~is_exact], within_edits)

    def _confirm(
        self,
        pairs: np.ndarray,
        predicate: Callable[[str, str, int], bool] | None = None,
    ) -> None:
        labels = self._forest.labels
        max_edits = allowed_edits(self._host_lengths[pairs[0]], self._similarity)
        candidates = np.vstack(
            (
                pairs,
                self._host_places[pairs[0]],
                self._guest_places[pairs[1]],
                max_edits,
            )
        )
        for (
            build_idx,
            probe_idx,
            build_position,
            probe_position,
            edit_limit,
        ) in candidates.T.tolist():
            if labels[build_position] != labels[probe_position]:
                texts = (
                    line.as_py()[:-1].decode()
                    for line in (self._hosts[build_idx], self._guests[probe_idx])
                )
                if predicate is None or predicate(*texts, edit_limit):
                    self._forest.connect(build_position, probe_position)
