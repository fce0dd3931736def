"""Vectorised bounds on the edit similarity of normalised lines. The bounds are exact, with no false negatives."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from bomlens.llm.arrays import (
    CACHED_BYTES,
    flatten_to_bytes,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_bounds,
)

_QGRAM_SIZE = 3
# Bucket collisions between q-grams only loosen the bound.
_QGRAM_BUCKETS = 224
_MAX_QGRAM_REPEATS = 3
# A float32 represents integers of up to this many bits exactly.
_EXACT_BITS = 24
_ALPHABET_SIZE = 64
# The most frequent characters each get their own letter in the reduced alphabet.
_DEDICATED_LETTERS = 48
# Lanes per batch, small enough to fit in the CPU cache.
_LANES = 1 << 13
# Longer texts skip screening because comparing them one pair at a time is faster.
_SCREENING_THRESHOLD = 1536
# In longer texts, so many segments match in order by chance that the bound prunes nothing.
_SEGMENTATION_THRESHOLD = 1 << 16
_LANE_LENGTH = 64 * _QGRAM_SIZE
_CHAINS_PER_BATCH = 8000
_TABLES_PER_BATCH = 512
_STEPS_IN_CACHE = 4


def line_lengths(lines: pa.BinaryArray) -> np.ndarray:
    """Return the length of each line in characters, excluding its trailing space."""
    return pc.utf8_length(lines.view(pa.string())).to_numpy().astype(np.int64) - 1


def code_points(lines: pa.BinaryArray) -> np.ndarray:
    """Return the Unicode code points of all lines as one flat array."""
    return np.frombuffer(
        flatten_to_bytes(lines)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


def max_match_length(lengths: np.ndarray, similarity: Fraction) -> np.ndarray:
    """For each line length, return the maximum length of a similar line."""
    return lengths * similarity.denominator // similarity.numerator


def allowed_edits(
    longer_length: np.ndarray | int, similarity: Fraction
) -> np.ndarray | int:
    """Return the maximum edit distance between similar lines, given the length of the longer one."""
    return (
        longer_length
        * (similarity.denominator - similarity.numerator)
        // similarity.denominator
    )


class QGramBound:
    """Q-gram count filter (Ukkonen, 1992).

    An edit changes at most `width` of a line's q-grams, and all the rest also occur in the other line. The first few
    repeats of a q-gram in a line count as distinct q-grams. The counts are small, so several shorter lines are packed
    as bit fields into one column of the matrix product. Each field is biased so that reaching the required count
    carries into its top bit.
    """

    def __init__(
        self, lines: pa.BinaryArray, similarity: Fraction, width: int = _QGRAM_SIZE
    ) -> None:
        lengths = line_lengths(lines)
        self._offsets = counts_to_offsets(counts := np.maximum(lengths + 3 - width, 0))
        chunk_ranges = pairwise(run_bounds(self._offsets[1:] // CACHED_BYTES))
        qgrams = np.concatenate(
            [self._grams(lines[start:stop], width) for start, stop in chunk_ranges]
        )
        self._cells = _assign_balanced_buckets(np.bincount(qgrams), _QGRAM_BUCKETS)[
            qgrams
        ]
        field_bits = int(lengths.max() + 2).bit_length() + 1
        field_units = 1 << field_bits * np.arange(
            max(_EXACT_BITS // field_bits, 1), dtype=np.int32
        )
        self._present = np.zeros(
            (-(-len(lines) // len(field_units)), _QGRAM_BUCKETS), np.float32
        )
        for start in range(0, len(self._present), _QGRAM_BUCKETS):
            is_present = (
                self._counts(
                    start * len(field_units),
                    (start + _QGRAM_BUCKETS) * len(field_units),
                )
                > 0
            )
            for field, unit in enumerate(field_units):
                field_present = is_present[field :: len(field_units)]
                self._present[
                    start : start + len(field_present)
                ] += field_present * np.float32(unit)
        min_overlap = np.maximum(counts - width * allowed_edits(lengths, similarity), 0)
        self._tops = field_units << field_bits - 1
        self._starts = ((self._tops[0] - min_overlap) * field_units.sum()).astype(
            np.int32
        )

    @staticmethod
    def _grams(lines: pa.BinaryArray, width: int) -> np.ndarray:
        """Return a 16-bit hash of each q-gram and its occurrence number within the line, grouped by line."""
        sizes = line_lengths(lines) + 2
        hashes = _hash_qgrams(pc.binary_join_element_wise(b" ", lines, b""), width)
        counts = np.maximum(sizes + 1 - width, 0)
        keys = np.sort(
            counts_to_run_ids(counts) << 16
            | hashes[concat_ranges(counts_to_offsets(sizes)[:-1], counts)]
        )
        positions = np.arange(len(keys))
        repeats = positions - np.maximum.accumulate(
            positions * (np.diff(keys, prepend=-1) != 0)
        )
        return (keys + np.minimum(repeats, _MAX_QGRAM_REPEATS) * 0x9E37).astype(
            np.uint16
        )

    def _counts(self, start: int, stop: int) -> np.ndarray:
        offsets = self._offsets[start : stop + 1]
        row_starts = np.arange(len(offsets) - 1) * _QGRAM_BUCKETS
        indices = (
            row_starts.repeat(np.diff(offsets)) + self._cells[offsets[0] : offsets[-1]]
        )
        return (
            np.bincount(indices, minlength=len(row_starts) * _QGRAM_BUCKETS)
            .reshape(-1, _QGRAM_BUCKETS)
            .astype(np.float32)
        )

    def pairs(self, longer: slice, shorter: slice) -> np.ndarray:
        """Return a 2 x n array of (longer, shorter) line indices for the pairs that may share enough q-grams."""
        n_fields = len(self._tops)
        col_start = shorter.start // n_fields
        col_stop = -(-shorter.stop // n_fields)
        overlaps = (
            self._counts(longer.start, longer.stop)
            @ self._present[col_start:col_stop].T
        ).astype(np.int32)
        overlaps += self._starts[longer, None]
        overlaps &= int(self._tops.sum())
        rows, columns = np.divmod(np.flatnonzero(overlaps != 0), col_stop - col_start)
        hits, fields = np.nonzero(overlaps[rows, columns][:, None] & self._tops)
        candidates = np.stack(
            (rows[hits] + longer.start, (columns[hits] + col_start) * n_fields + fields)
        )
        return candidates[
            :, (shorter.start <= candidates[1]) & (candidates[1] < shorter.stop)
        ]


class SegmentBound:
    """Lower bound on edit distance from splitting lines into three-character segments.

    An edit changes at most one segment, and the rest stay in order. Each 64-bit lane covers 192 characters of the
    shorter line, one bit per three, and computes a bit-parallel longest common subsequence (LCS; Hyyro, 2004)
    with the segments that could have shifted there. Lanes are processed from left to right. Edits already
    accounted for cannot shift further segments, so later lanes have fewer segments to check.
    """

    def __init__(self, lines: pa.BinaryArray, similarity: Fraction) -> None:
        self._lengths = line_lengths(lines)
        self._similarity = similarity
        self._first_piece = offsets = counts_to_offsets(self._lengths // _QGRAM_SIZE)
        self._cell_bits = min(
            max(int(self._lengths.sum() // max(len(lines), 1)).bit_length() - 2, 8), 12
        )
        # The bound holds for any bucket assignment, so a small sample is enough to find the frequent trigrams.
        sample = lines.take(
            np.arange(0, len(lines), self._lengths.sum() // CACHED_BYTES + 1)
        )
        self._cells = _assign_balanced_buckets(
            16 * np.bincount(_hash_qgrams(sample), minlength=1 << 16) + 1,
            1 << self._cell_bits,
        )
        self._pieces = np.zeros(offsets[-1] * self._cells.itemsize // 8 + 2, np.uint64)
        segments = self._pieces.view(self._cells.dtype)
        for start, stop in pairwise(
            run_bounds(4 * np.cumsum(self._lengths) // CACHED_BYTES)
        ):
            shifts = (
                counts_to_offsets(self._lengths[start:stop] + 1)[:-1]
                - _QGRAM_SIZE * offsets[start:stop]
            )
            positions = np.arange(
                _QGRAM_SIZE * offsets[start], _QGRAM_SIZE * offsets[stop], _QGRAM_SIZE
            )
            positions += shifts.repeat(self._lengths[start:stop] // _QGRAM_SIZE)
            segments[offsets[start] : offsets[stop]] = self._cells.take(
                _hash_qgrams(lines[start:stop]).take(positions)
            )
        self._tables = np.empty(_TABLES_PER_BATCH << self._cell_bits, np.uint64)

    def least_edits(
        self, longer: np.ndarray, other_lines: pa.BinaryArray, shorter: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each pair's edit distance, assuming the pair is similar.

        `longer` indexes this instance's lines. `shorter` indexes `other_lines`, and must not select a longer line.
        """
        lengths = self._lengths[longer]
        other_lengths = line_lengths(other_lines)
        allowed = allowed_edits(lengths, self._similarity)
        length_diff = lengths - other_lengths[shorter]
        n_segments = lengths // _QGRAM_SIZE
        n_bits = (other_lengths // _QGRAM_SIZE)[shorter]
        offsets = self._first_piece[longer]
        slack = (allowed - length_diff) // 2
        min_shift = -(slack // _QGRAM_SIZE)
        max_shift = (length_diff + slack + 2) // _QGRAM_SIZE
        buckets = np.append(
            self._cells.take(_hash_qgrams(other_lines)),
            np.zeros(_LANE_LENGTH, self._cells.dtype),
        )
        other_offsets = counts_to_offsets(other_lengths + 1)
        max_unmatched = allowed - n_segments + n_bits
        # `unmatched` counts the bits of the lanes processed so far that are not part of any LCS.
        unmatched = np.zeros_like(lengths)
        bits_done = 0
        active = np.flatnonzero(n_bits <= _SEGMENTATION_THRESHOLD // _QGRAM_SIZE)
        while len(
            active := active[
                (unmatched[active] <= max_unmatched[active])
                & (n_bits[active] > bits_done)
            ]
        ):
            max_lanes = max(_CHAINS_PER_BATCH // 2 // len(active), 1)
            n_lanes = np.minimum(n_bits[active] - bits_done + 63 >> 6, max_lanes)
            pair = active.repeat(n_lanes)
            start_bit = bits_done + 64 * concat_ranges(0, n_lanes)
            if max_lanes > 1:
                order = np.argsort(start_bit, kind="stable")
                pair, start_bit = pair[order], start_bit[order]
            # A segment t positions ahead of its bit is preceded by t + unmatched edited segments. The edits after it
            # must cover the gap between its shift (3t - 2 to 3t characters) and the length difference.
            budget = allowed[pair] - unmatched[pair]
            used_bits = np.minimum(n_bits[pair] - start_bit, 64)
            pair_diff = length_diff[pair]
            start = np.maximum(
                start_bit + np.maximum(min_shift[pair], pair_diff - budget + 1 >> 1), 0
            )
            stop = np.minimum(
                start_bit
                + used_bits
                + np.minimum(max_shift[pair], budget + pair_diff + 2 >> 2),
                n_segments[pair],
            )
            lane_offsets = other_offsets[shorter[pair]] + _QGRAM_SIZE * start_bit
            np.add.at(
                unmatched,
                pair,
                self._missed(
                    buckets,
                    lane_offsets,
                    used_bits,
                    offsets[pair] + start,
                    stop - start,
                ),
            )
            bits_done += 64 * max_lanes
        return np.maximum(n_segments - n_bits + unmatched, length_diff)

    def _missed(
        self,
        buckets: np.ndarray,
        offsets: np.ndarray,
        used_bits: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Count each lane's used bits that are not in its LCS. Adjacent lanes with equal offsets share a mask table."""
        is_new = np.append(True, offsets[1:] != offsets[:-1])
        unmatched = np.empty(len(offsets), np.uint64)
        table_ids = np.cumsum(is_new) - 1
        offsets = offsets[is_new]
        cumulative_load = (
            table_ids * _CHAINS_PER_BATCH
            + np.arange(len(table_ids)) * _TABLES_PER_BATCH
        )
        n_batches = cumulative_load[-1] // (_CHAINS_PER_BATCH * _TABLES_PER_BATCH) + 1
        windows = sliding_window_view(buckets, _QGRAM_SIZE * used_bits.max())
        for batch in starmap(
            slice,
            pairwise(
                run_bounds(cumulative_load * n_batches // (cumulative_load[-1] + 1))
            ),
        ):
            masks = self._masks(
                windows[offsets[table_ids[batch][0] : table_ids[batch][-1] + 1]]
            )
            unmatched[batch] = self._chains(
                masks,
                table_ids[batch] - table_ids[batch][0] << self._cell_bits,
                starts[batch],
                counts[batch],
            )
        return np.bitwise_count(unmatched << (64 - used_bits).view(np.uint64)).astype(
            np.int64
        )

    def _masks(self, windows: np.ndarray) -> np.ndarray:
        """Build a bitmask of trigram start positions per window and bucket. The next call overwrites the result."""
        masks, buckets, (count, width) = (
            self._tables[: len(windows) << self._cell_bits],
            windows.ravel(),
            windows.shape,
        )
        masks.view(np.uint8).fill(0)
        mask_indices = windows.astype(np.int64)
        mask_indices += np.arange(count)[:, None] << self._cell_bits
        bits = np.tile(
            np.uint64(1) << np.arange(width, dtype=np.uint64) // _QGRAM_SIZE, count
        )
        # `add.at` is much faster than `bitwise_or.at`, but must not set the same bit twice.
        for lag in range(1, _QGRAM_SIZE):
            duplicates = np.flatnonzero(buckets[lag:] == buckets[:-lag]) + lag
            bits[duplicates[duplicates % _QGRAM_SIZE >= lag]] = 0
        np.add.at(masks, mask_indices.ravel(), bits)
        return masks

    def _chains(
        self,
        masks: np.ndarray,
        table_offsets: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return each lane's mask of unmatched bits after its LCS with `counts` segments beginning at `starts`."""
        max_count = max(counts.max(), 0)
        order = np.argsort(
            (max_count - np.maximum(counts, 0)).astype(np.min_scalar_type(max_count)),
            kind="stable",
        )
        table_offsets = table_offsets[order]
        n_active = np.searchsorted(-counts[order], -np.arange(max_count)).tolist()
        state = unmatched = np.full(len(table_offsets), ~np.uint64(0))
        for step, buckets in zip(
            range(0, max_count, _STEPS_IN_CACHE), self._steps(starts[order], n_active)
        ):
            mask_indices = buckets[:, : n_active[step]].astype(np.int64, order="C")
            mask_indices += table_offsets[: n_active[step]]
            for matches, n in zip(
                masks.take(mask_indices, mode="wrap"),
                n_active[step : step + _STEPS_IN_CACHE],
            ):
                state, matches = state[:n], matches[:n]
                matches &= state
                carried = state + matches
                state -= matches
                state |= carried
        unmatched[order] = unmatched.copy()
        return unmatched

    def _steps(self, starts: np.ndarray, n_active: list[int]) -> Iterator[np.ndarray]:
        """Yield the segment buckets from each start onwards, a few rows at a time, reading them as 64-bit words."""
        per_word = 8 // self._cells.itemsize
        word_index = starts // per_word
        shift = (starts % per_word * (64 // per_word)).view(np.uint64)
        next_word = self._pieces.take(word_index, mode="clip")
        left_shift = 64 - shift
        for offset, n in enumerate(n_active[::per_word], 1):
            word = next_word[:n] >> shift[:n]
            next_word = self._pieces[offset:].take(word_index[:n], mode="clip")
            word |= next_word << left_shift[:n]
            buckets = word.view(self._cells.dtype).reshape(n, per_word).T
            for step in range(0, per_word, _STEPS_IN_CACHE):
                yield buckets[step : step + _STEPS_IN_CACHE]


def _assign_balanced_buckets(frequencies: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each q-gram to a bucket. Frequent q-grams get their own, and the other buckets are roughly balanced."""
    order = np.argsort(-frequencies)
    cum_freq = counts_to_offsets(frequencies[order])
    buckets = np.empty_like(order)
    ranks = np.arange(min(n_buckets - 1, len(order)))
    n_dedicated = int(
        (
            frequencies[order[ranks]] * (n_buckets - ranks)
            > cum_freq[-1] - cum_freq[ranks]
        ).sum()
    )
    cum_shared = cum_freq[n_dedicated:] - cum_freq[n_dedicated]
    buckets[order] = np.append(
        ranks[:n_dedicated],
        n_dedicated
        + cum_shared[:-1] * (n_buckets - n_dedicated) // (cum_shared[-1] + 1),
    )
    return buckets.astype(np.min_scalar_type(n_buckets - 1))


def _hash_qgrams(lines: pa.BinaryArray, width: int = _QGRAM_SIZE) -> np.ndarray:
    """Return a 16-bit hash of the q-gram starting at each position of `code_points`."""
    codes = code_points(lines)
    multiplier = np.uint32(0x9E3779B1)
    hashes = codes * multiplier
    for offset in range(1, width):
        hashes[:-offset] += codes[offset:]
        hashes *= multiplier
    return (hashes >> 16).astype(np.uint16)


class DistanceBound:
    """Edit distance over a reduced 64-letter alphabet, which is a lower bound on the true distance.

    Runs Myers's bit-vector algorithm (1999) on many pairs at once. Each lane covers 64 characters of the longer line.
    """

    def __init__(self, lines: pa.BinaryArray, similarity: Fraction) -> None:
        self._lengths = line_lengths(lines)
        self._similarity = similarity
        codes = code_points(lines)
        sizes = self._lengths + 1
        frequencies = np.bincount(codes)
        used_codes = np.flatnonzero(frequencies)
        letters = np.zeros(len(frequencies), np.uint8)
        rank = np.argsort(np.argsort(-frequencies[used_codes]))
        letters[used_codes] = np.where(
            rank < _DEDICATED_LETTERS,
            rank,
            _DEDICATED_LETTERS + rank % (_ALPHABET_SIZE - _DEDICATED_LETTERS),
        )
        self._letters = letters[codes]
        self._starts = counts_to_offsets(sizes)
        self._first_lane = counts_to_offsets((sizes + 63) >> 6)
        self._masks = np.zeros(self._first_lane[-1] * _ALPHABET_SIZE, np.uint64)
        for start, stop in pairwise(run_bounds(8 * self._starts[1:] // CACHED_BYTES)):
            positions = concat_ranges(
                self._first_lane[start:stop] << 6, sizes[start:stop]
            )
            mask_indices = (positions >> 6) * _ALPHABET_SIZE + self._letters[
                self._starts[start] : self._starts[stop]
            ]
            np.add.at(
                self._masks,
                mask_indices,
                np.uint64(1) << (positions & 63).view(np.uint64),
            )
        has_collision = self._masks.reshape(-1, _ALPHABET_SIZE)[
            :, np.bincount(letters[used_codes], minlength=_ALPHABET_SIZE) > 1
        ].any(axis=1)
        self._is_folded = (
            np.diff(counts_to_offsets(has_collision)[self._first_lane]) > 0
        )

    def is_exact(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair accepted by `possible` is guaranteed to be similar.

        This holds if the pair was screened and at least one of its lines has no collisions in the reduced alphabet.
        """
        is_screened = (
            np.maximum(self._lengths[left], self._lengths[right])
            <= _SCREENING_THRESHOLD
        )
        return is_screened & ~(self._is_folded[left] & self._is_folded[right])

    def possible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of lines, indexed by `left` and `right`, may be similar.

        Truncating both lines by the same number of characters never increases their distance, so a first pass over
        a prefix (about a third of the line) rejects most dissimilar pairs.
        """
        left_is_longer = self._lengths[left] >= self._lengths[right]
        longer = np.where(left_is_longer, left, right)
        shorter = np.where(left_is_longer, right, left)
        n_rows = self._lengths[longer]
        n_cols = self._lengths[shorter]
        allowed = allowed_edits(n_rows, self._similarity)
        is_candidate = n_rows - n_cols <= allowed
        for n_trimmed in (
            np.clip(n_rows - allowed * 3 // 2 - 8, 0, n_cols - 1),
            np.zeros_like(n_rows),
        ):
            active = np.flatnonzero(
                is_candidate & (n_rows - n_trimmed <= _SCREENING_THRESHOLD)
            )
            heights = (n_rows - n_trimmed)[active]
            widths = (n_cols - n_trimmed)[active]
            n_lanes = (heights + 63) >> 6
            order = np.argsort(n_lanes * _SCREENING_THRESHOLD + widths)
            batch_ids = np.cumsum(n_lanes[order]) // _LANES + np.log2(
                n_lanes[order]
            ).astype(np.int64)
            for start, stop in pairwise(run_bounds(batch_ids)):
                batch = order[start:stop]
                pairs = active[batch]
                is_candidate[pairs] = self._within(
                    longer[pairs],
                    shorter[pairs],
                    heights[batch],
                    widths[batch],
                    allowed[pairs],
                )
        return is_candidate

    def _within(
        self,
        longer: np.ndarray,
        shorter: np.ndarray,
        n_rows: np.ndarray,
        n_cols: np.ndarray,
        allowed: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair's banded edit distance is at most `allowed`.

        Each lane runs one column behind the lane above it and consumes its carries. A lane only runs inside the band
        reachable with the allowed edits. Outside it, every character counts as an edit. `vp`/`vn` and `hp`/`hn` are
        the positive/negative vertical and horizontal deltas, and `d0` marks zero diagonal deltas.
        """
        lanes = np.arange(n_rows.max() + 63 >> 6)
        slack = (allowed - n_rows + n_cols) // 2
        starts = np.maximum(64 * lanes - (n_rows - n_cols + slack).max() - 1, 0) + lanes
        stops = np.minimum(64 * (lanes + 1) + slack.max(), n_cols.max()) + lanes
        ends = np.minimum(n_cols + lanes[:, None], stops[:, None]).ravel()
        steps = np.arange(stops[-1] + 1)
        end_order = np.argsort(ends)
        n_finished, tops, bottoms = (
            np.searchsorted(bounds, steps, "right").tolist()
            for bounds in (ends[end_order], stops, starts)
        )
        table_offsets = (self._first_lane[longer] + lanes[:, None]) * _ALPHABET_SIZE
        line_starts = self._starts[shorter]
        letters = self._letters.take(line_starts + steps[::-1, None], mode="clip")
        all_vn, final_vp, final_vn = np.zeros((3, *table_offsets.shape), np.uint64)
        all_vp, (hp_carry, hn_carry) = ~all_vn, np.zeros(
            (2, len(lanes) + 1, len(n_rows)), np.uint64
        )
        hp_carry[0] = 1
        for step, (top, bottom) in enumerate(zip(tops[:-1], bottoms)):
            active = slice(top, bottom)
            below = slice(top + 1, bottom + 1)
            vp, vn = all_vp[active], all_vn[active]
            matches = self._masks.take(
                table_offsets[active] + letters[-1 - step :][active], mode="clip"
            )
            matches |= hn_carry[active]
            d0 = (((matches & vp) + vp) ^ vp) | matches | vn
            hp, hn = vn | ~(d0 | vp), d0 & vp
            hp_shifted = hp << 1 | hp_carry[active]
            hn_shifted = hn << 1 | hn_carry[active]
            np.right_shift(hp, 63, out=hp_carry[below])
            np.right_shift(hn, 63, out=hn_carry[below])
            np.bitwise_or(hn_shifted, ~(d0 | hp_shifted), out=vp)
            np.bitwise_and(d0, hp_shifted, out=vn)
            if step and top != tops[step - 1]:
                hp_carry[top], hn_carry[top] = 1, 0
            if len(finished := end_order[n_finished[step] : n_finished[step + 1]]):
                final_vp.put(finished, all_vp.take(finished))
                final_vn.put(finished, all_vn.take(finished))
        unused_bits = np.maximum(64 * (lanes[:, None] + 1) - n_rows, 0).view(np.uint64)
        delta = np.bitwise_count(final_vp << unused_bits).astype(
            np.int64
        ) - np.bitwise_count(final_vn << unused_bits)
        return n_cols + delta.sum(axis=0) <= allowed
