"""Bucket lines by shared substrings to find candidate pairs. Each line yields one substring per word.

A fixed-width substring starts at every space, and at every character too far from the next space (in long words
and in scripts without spaces). Substrings wrap around from the end of the line to its start, so n edited words
leave n unchanged runs. One run at least as wide as a substring puts two lines in the same bucket, regardless of
the number of edits. Longer lines have longer unchanged runs and use wider substrings to reduce false positives.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.llm.arrays import (
    CACHED_BYTES,
    binary_array,
    chunks,
    flatten_to_bytes,
    list_array,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_bounds,
)
from bomlens.llm.edit_bounds import line_lengths, max_match_length
from bomlens.llm.simhash import Features
from bomlens.llm.storage import store
from bomlens.tasks import Batches, map_batches, map_groups

# Inclusive upper bound of each length class except the last, and the substring width of each class in bytes.
_LENGTH_CLASS_BOUNDS = (128, 256, 512)
_SUBSTRING_WIDTHS = (14, 16, 18, 20)
_SPACE = 0x20
# Target bytes of source text per slice. The substring keys of a slice are sorted together.
_SLICE_BYTES = 4 << 20
# Substring keys are larger than their text, so they are shuffled in passes, with one pass on disk at a time.
_NUM_PASSES = 2
# Low bits of the node id stored in each entry. The high bits are shared by all entries in a row.
_NODE_BITS = 15


def compute_substring_keys(
    lines: pa.BinaryArray,
    similarity: Fraction,
    pass_index: int = 0,
    num_passes: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line index and hash of each substring of the normalised lines. Equal substrings share a pass.

    Two lines are matched in the longer one's length class, so a line is also hashed in its possible matches' classes.
    """
    lengths = line_lengths(lines)
    min_class, max_class = (
        np.searchsorted(_LENGTH_CLASS_BOUNDS, length)
        for length in (lengths, max_match_length(lengths, similarity))
    )
    rows, keys = [], []
    for length_class, width in enumerate(_SUBSTRING_WIDTHS):
        class_rows = np.flatnonzero(
            (min_class <= length_class) & (length_class <= max_class)
        )
        line_indices, hashes = _hash_substrings(
            lines.take(class_rows), width, pass_index, num_passes
        )
        rows.append(class_rows[line_indices])
        keys.append(hashes)
    return np.concatenate(rows), np.concatenate(keys)


def find_shared_buckets(
    lines: DataFrame,
    last_candidate_groups: np.ndarray,
    num_blocks: int,
    similarity: Fraction,
) -> DataFrame:
    """Bucket the `lines` (`group`, `node`, `size`, `text`) that share a substring or a SimHash block.

    `last_candidate_groups` maps each group to the last group that may contain a match. Each output row lists `nodes`
    from one `group`, their `buckets`, and the number of candidate `pairs` with earlier lines in those buckets.

    Each key is shuffled as a 64-bit entry that packs the low bits of its hash, the group and the low bits of the
    node id. The high bits of the hash determine the slice. Hash collisions only add candidate pairs to compare.
    """
    num_slices = (lines.agg(F.sum("size")).first()[0] or 0) // (
        _NUM_PASSES * _SLICE_BYTES
    ) + 1
    line_bits = _NODE_BITS + len(last_candidate_groups).bit_length()

    def run_pass(pass_index: int) -> DataFrame:
        def encode_entries(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            rows, keys = compute_substring_keys(
                part["text"], similarity, pass_index, _NUM_PASSES
            )
            if pass_index == 0:
                rows = np.append(rows, np.arange(len(part)).repeat(num_blocks))
                keys = np.append(
                    keys, mix64(Features(part["text"], num_blocks).blocks().ravel())
                )
            line_ids = part["group"].to_numpy() << _NODE_BITS | part[
                "node"
            ].to_numpy() % (1 << _NODE_BITS)
            slice_ids = ((keys >> 32) * num_slices >> 32).astype(
                np.min_scalar_type(num_slices)
            )
            return slice_ids, keys << line_bits | line_ids.view(np.uint64)[rows]

        def partition_entries(batches: Batches) -> Batches:
            for chunk in chunks(batches):
                bases = chunk["node"].to_numpy() >> _NODE_BITS << _NODE_BITS
                for start, stop in pairwise(run_bounds(bases)):
                    parts = chunks([chunk[start:stop]], max_bytes=CACHED_BYTES)
                    slice_ids, entries = map(
                        np.concatenate, zip(*map(encode_entries, parts))
                    )
                    nonempty_slices = np.flatnonzero(counts := np.bincount(slice_ids))
                    rows = binary_array(
                        entries[np.argsort(slice_ids, kind="stable")],
                        8 * counts_to_offsets(counts[nonempty_slices]),
                    )
                    columns = {
                        "slice": nonempty_slices + pass_index * num_slices,
                        "base": np.full_like(nonempty_slices, bases[start]),
                    }
                    yield pa.record_batch({**columns, "entries": rows})

        def build_slice_buckets(table: pa.Table) -> pa.Table:
            return _build_buckets(
                table["slice"][0].as_py(),
                *_filter_repeated_keys(table, line_bits),
                last_candidate_groups,
            )

        partitioned = map_batches(
            lines.select("group", "node", "text"),
            partition_entries,
            "slice long, base long, entries binary",
        )
        buckets = map_groups(
            partitioned,
            ["slice"],
            build_slice_buckets,
            "group long, nodes array<long>, buckets array<long>, pairs long",
        )
        return store(buckets, "buckets", compact=True)

    return reduce(lambda acc, df: acc.union(df), map(run_pass, range(_NUM_PASSES)))


def _hash_substrings(
    lines: pa.BinaryArray, width: int, pass_index: int, num_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.binary_length(lines).to_numpy()
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(
            b" ", lines, pc.binary_slice(lines, 0, width), b" ", b""
        )
    )
    padded = np.append(data, np.zeros(width + 8, np.uint8))
    space_ahead = padded == _SPACE
    for exponent in range((width - 1).bit_length()):
        step = min(1 << exponent, width - (1 << exponent))
        space_ahead = space_ahead[:-step] | space_ahead[step:]
    is_start = (data == _SPACE) | ~space_ahead[: len(data)] & (data & 0xC0 != 0x80)
    # Assign each substring to a pass from a few of its bytes, so that its full hash is computed only once.
    pass_hash = sum(
        padded[step : step + len(data)] * factor
        for step, factor in ((1, 167), (2, 89), (5, 211))
    )
    is_start &= (256 * pass_index // num_passes <= pass_hash) & (
        pass_hash <= 256 * (pass_index + 1) // num_passes - 1
    )
    ends = np.maximum(
        np.minimum(offsets[:-1] + sizes, offsets[1:] - width), offsets[:-1]
    )
    is_start[concat_ranges(ends, offsets[1:] - ends)] = False
    starts = np.flatnonzero(is_start)
    num_words = -(-width // 8)
    windows = np.ndarray(len(data) + 1, f"V{8 * num_words}", padded, strides=1)
    *full_words, last_word = windows[starts].view("<u8").reshape(-1, num_words).T
    hashes = mix64((last_word << 8 * (8 * num_words - width)) ^ np.uint64(width))
    for word in full_words:
        hashes = mix64(hashes ^ word)
    return counts_to_run_ids(np.diff(np.searchsorted(starts, offsets))), hashes


def _filter_repeated_keys(
    slice_table: pa.Table, line_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a slice's entries into keys, groups and nodes, sorted in that order. Most singleton keys are dropped."""
    data, offsets = flatten_to_bytes(
        slice_table["entries"].cast(pa.large_binary()).combine_chunks()
    )
    entries = data.view(np.uint64)
    # Pack each key's index into its low bits and sort in place, which is much faster than `argsort`.
    index_mask = np.uint64((1 << max(line_bits, len(entries).bit_length())) - 1)
    sort_keys = entries & ~index_mask
    sort_keys |= np.arange(len(entries), dtype=np.uint64)
    sort_keys.sort()
    is_repeat = sort_keys[1:] ^ sort_keys[:-1] <= index_mask
    indices = np.sort(
        sort_keys[np.append(is_repeat, False) | np.append(False, is_repeat)]
        & index_mask
    ).view(np.int64)
    entries = entries[indices].view(np.int64)
    bases = (
        slice_table["base"]
        .to_numpy()
        .repeat(np.diff(indices.searchsorted(offsets // 8)))
    )
    order = np.lexsort((bases, entries))
    entries, nodes = entries[order], bases[order] + entries[order] % (1 << _NODE_BITS)
    return entries >> line_bits, entries % (1 << line_bits) >> _NODE_BITS, nodes


def _build_buckets(
    number: int,
    keys: np.ndarray,
    groups: np.ndarray,
    nodes: np.ndarray,
    last_candidate_groups: np.ndarray,
) -> pa.Table:
    """Bucket lines by key, splitting where groups are too far apart to match. Single-line buckets are dropped."""
    is_bucket_start, is_new_member = np.ones((2, len(keys)), bool)
    is_bucket_start[1:] = (keys[1:] != keys[:-1]) | (
        groups[1:] > last_candidate_groups[groups[:-1]]
    )
    is_new_member[1:] = is_bucket_start[1:] | (nodes[1:] != nodes[:-1])
    bucket_ids = np.cumsum(is_bucket_start)
    keep_mask = is_new_member & (np.bincount(bucket_ids, is_new_member)[bucket_ids] > 1)
    bucket_ids = bucket_ids[keep_mask]
    nodes = nodes[keep_mask]
    groups = groups[keep_mask]
    pair_counts = np.arange(len(bucket_ids)) - np.searchsorted(
        bucket_ids << 32 | last_candidate_groups[groups], bucket_ids << 32 | groups
    )
    group_order, (unique_groups, counts) = np.argsort(groups, kind="stable"), np.unique(
        groups, return_counts=True
    )
    columns = {
        "group": unique_groups,
        "nodes": list_array(nodes[group_order], counts),
        "buckets": list_array(number << 32 | bucket_ids[group_order], counts),
        "pairs": np.bincount(groups, pair_counts)[unique_groups].astype(np.int64),
    }
    return pa.table(columns)
