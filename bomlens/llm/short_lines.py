"""Exact similarity join for short lines. Blocking keys are not used, since a few edits can change all of them.

All pairs of groups with similar line lengths are compared. Exact length and bigram bounds, evaluated with
matrix products, prune nearly all line pairs before any edit distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.llm.edit_bounds import (
    DistanceBound,
    QGramBound,
    allowed_edits,
    max_match_length,
)
from bomlens.llm.edit_distance import within_edits
from bomlens.llm.forest import SpanningForest
from bomlens.llm.length_groups import (
    GROUP_PAYLOAD_SCHEMA,
    GroupJoin,
    serialise_group,
    assign_length_groups,
)
from bomlens.llm.storage import store
from bomlens.tasks import map_groups

_GROUP_LINES = 8192
_STRIP_LINES = 256
# Limit the probe lines per strip so that the matrix product fits in the CPU cache.
_PROBES_PER_STRIP = 3072
# Batch sizes, in pairs, for computing distance bounds and for the subsequent spanning forest lookups.
_CANDIDATE_BATCH_PAIRS = 1 << 14
_LIKELY_PAIRS = 256
_LEAST_TURN_BYTES = 64 << 20
# Each pass shuffles about this many copies of the short lines.
_COPIES_PER_PASS = 4


def link_short_lines(
    lines: DataFrame, max_length: int, similarity: Fraction
) -> DataFrame:
    """Return edges from `node` to a smaller `parent` that connect all similar `lines` up to `max_length` characters."""
    short_lines = store(
        lines.select("node", "text", "length").filter(F.col("length") <= max_length),
        "short-lines",
    )
    length_counts = (
        short_lines.groupBy("length").agg(F.count("*").alias("weight")).toArrow()
    )
    if not (n_lines := pc.sum(length_counts["weight"]).as_py()):
        return short_lines.select("node", F.col("node").alias("parent"))

    def pack_group(group: pa.Table) -> pa.Table:
        return serialise_group(group)

    payloads = store(
        map_groups(
            assign_length_groups(short_lines, length_counts, _GROUP_LINES),
            ["group"],
            pack_group,
            GROUP_PAYLOAD_SCHEMA,
        ),
        "parcels",
    )
    bytes_per_pass = max(_COPIES_PER_PASS * n_lines * max_length, _LEAST_TURN_BYTES)
    return GroupJoin(_build_spanning_forest, similarity, bytes_per_pass).links(payloads)


def _build_spanning_forest(
    hosts: pa.Table, guests: Iterator[pa.Table], similarity: Fraction
) -> pa.Table:
    """Build a spanning forest of the similar lines in a tile, skipping pairs that are already connected."""
    probe_rows = pa.concat_tables(reversed(list(guests)))
    tile_rows = pa.concat_tables(
        [probe_rows[: hosts["place"][0].as_py()], hosts]
    ).combine_chunks()
    lines = tile_rows["text"].chunk(0)
    lengths = tile_rows["length"].to_numpy()
    forest = SpanningForest(len(tile_rows))
    qgram_bound = QGramBound(lines, similarity, width=2)
    distance_bound = DistanceBound(lines, similarity)

    def filter_unconnected(pairs: np.ndarray) -> np.ndarray:
        return pairs[
            :,
            (pairs[0] > pairs[1])
            & (forest.labels[pairs[0]] != forest.labels[pairs[1]]),
        ]

    def verify_and_connect(pairs: np.ndarray) -> None:
        pairs = pairs[:, distance_bound.possible(*pairs)]
        for start in range(0, pairs.shape[1], _LIKELY_PAIRS):
            batch = filter_unconnected(pairs[:, start : start + _LIKELY_PAIRS])
            for longer, shorter, is_exact in zip(
                *batch.tolist(), distance_bound.is_exact(*batch)
            ):
                if forest.labels[longer] != forest.labels[shorter]:
                    texts = (
                        lines[index].as_py()[:-1].decode()
                        for index in (longer, shorter)
                    )
                    if is_exact or within_edits(
                        *texts, allowed_edits(int(lengths[longer]), similarity)
                    ):
                        forest.connect(longer, shorter)

    candidates = np.zeros((2, 0), np.int64)
    for strip in _iter_strips(len(hosts), len(probe_rows), lengths, similarity):
        candidates = np.hstack(
            (candidates, filter_unconnected(qgram_bound.pairs(*strip)))
        )
        if candidates.shape[1] >= _CANDIDATE_BATCH_PAIRS:
            verify_and_connect(candidates)
            candidates = candidates[:, :0]
    verify_and_connect(candidates)
    return forest.links(tile_rows["node"].to_numpy())


def _iter_strips(
    hosts: int, guests: int, lengths: np.ndarray, similarity: Fraction
) -> Iterator[tuple[slice, slice]]:
    """Yield (build, probe) slices of the last `hosts` and first `guests` lines, skipping later or too-short probes."""
    max_lengths = max_match_length(lengths, similarity)
    for start in range(len(lengths) - hosts, len(lengths), _STRIP_LINES):
        stop = min(start + _STRIP_LINES, len(lengths))
        probe_start = np.searchsorted(max_lengths, lengths[start])
        probe_stop = min(stop, guests)
        for batch_start in range(probe_start, probe_stop, _PROBES_PER_STRIP):
            yield slice(start, stop), slice(
                batch_start, min(batch_start + _PROBES_PER_STRIP, probe_stop)
            )
