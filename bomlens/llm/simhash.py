"""SimHash line fingerprints, split into blocks for pigeonhole matching.

A line's features are its distinct word bigrams; in scripts without spaces, every character ends a word.
Each fingerprint bit is a majority vote over hashed features (Charikar, 2002). Fingerprints whose Hamming
distance is less than the number of blocks share at least one block, so a join on blocks finds all such pairs.

If every feature contributed to every bit, one changed word would flip bits across the whole fingerprint, and
most edited lines would be missed. The projections are therefore sparse: a feature contributes only to the
block its first word hashes to. A changed word then affects at most three blocks, so the pigeonhole principle
applies to edits as well as bits. A block with so little information that unrelated lines would collide
falls back to the SimHash of all the line's features.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bomlens.llm.arrays import (
    binary_array,
    distinct,
    flatten_to_bytes,
    hash_spans,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
)

# Matches lines that still have content after normalisation.
CONTENT_PATTERN = r"[0-9A-Za-z]|[^\x00-\x7F]"
# Minimum total letter count of a block's features. Short words are common and carry little information.
_MIN_LETTERS = 16
_SPACE = 0x20
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
)
# Scripts written without spaces between words, and the smallest UTF-8 lead byte of their characters.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_UNSPACED_MIN_LEAD_BYTE = 0xE0


def normalise(lines: pa.Array) -> pa.BinaryArray:
    """Lowercase each line and end every word with a single space. ASCII punctuation is treated as whitespace."""
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(lines).cast(pa.string()), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    is_extra_space = data == _SPACE
    is_extra_space[1:] &= data[:-1] == _SPACE
    return binary_array(
        data[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


def _with_word_breaks(lines: pa.BinaryArray) -> pa.BinaryArray:
    """Put one space after each unspaced-script character in normalised lines. A prefilter skips most lines."""
    data, offsets = flatten_to_bytes(lines)
    is_candidate = (
        np.diff(
            np.searchsorted(np.flatnonzero(data >= _UNSPACED_MIN_LEAD_BYTE), offsets)
        )
        > 0
    )
    if not is_candidate.any():
        return lines
    segmented = pc.replace_substring_regex(
        lines.filter(is_candidate).view(pa.string()),
        f"({_UNSPACED_SCRIPT_PATTERN}) ?",
        r"\1 ",
    )
    return pc.replace_with_mask(
        lines, pa.array(is_candidate), segmented.view(pa.binary())
    )


class Features:
    """Distinct bigram features of normalised lines, each assigned to a fingerprint block."""

    def __init__(self, lines: pa.BinaryArray, n_blocks: int) -> None:
        data, offsets = flatten_to_bytes(_with_word_breaks(lines))
        word_ends = np.flatnonzero(data == _SPACE)
        counts = np.diff(np.searchsorted(word_ends, offsets))
        lengths = np.diff(word_ends, prepend=-1) - 1
        word_hashes = hash_spans(data, word_ends - lengths, lengths)
        last_indices = counts_to_offsets(counts)[1:][counts > 0] - 1
        next_hashes = np.roll(word_hashes, -1)
        next_lengths = np.roll(lengths, -1)
        next_hashes[last_indices] = next_lengths[last_indices] = 0
        # Pack each feature's (line, block) cell, hash and letter count into one integer to deduplicate in one sort.
        # Cap the letter count so that no single feature reaches a block's minimum.
        cell_ids = (counts_to_run_ids(counts) * n_blocks).view(np.uint64) + (
            (word_hashes >> 32) * n_blocks >> 32
        )
        letter_counts = np.minimum(lengths + next_lengths, _MIN_LETTERS - 1).view(
            np.uint64
        )
        packed = distinct(
            cell_ids << 32
            | (mix64(word_hashes) + next_hashes) >> 36 << 4
            | letter_counts
        )
        self._shape = len(lines), n_blocks
        self._cell = (packed >> 32).view(np.int64)
        self._hashes = mix64(packed << 32)
        self._letters = packed & 15

    def blocks(self) -> np.ndarray:
        """Return each line's fingerprint as a row of 64-bit blocks."""
        n_cells = math.prod(self._shape)
        needs_fallback = (
            np.bincount(self._cell, self._letters, n_cells).reshape(self._shape)
            < _MIN_LETTERS
        )
        block_hashes = majority_bits(self._hashes, self._cell, n_cells).reshape(
            self._shape
        )
        return np.where(
            needs_fallback,
            self.whole_lines(needs_fallback.any(axis=1))[:, None],
            block_hashes,
        )

    def whole_lines(self, line_mask: np.ndarray | None = None) -> np.ndarray:
        """Return the 64-bit SimHash of all features in each line, computed only for lines in `line_mask` if given."""
        line_ids = self._cell // self._shape[1]
        selection = slice(None) if line_mask is None else line_mask[line_ids]
        return majority_bits(
            self._hashes[selection], line_ids[selection], self._shape[0]
        )


def majority_bits(hashes: np.ndarray, cell_ids: np.ndarray, n_cells: int) -> np.ndarray:
    """Return, for each cell, the bits that are set in more than half of its hashes.

    Several bit positions are counted at once in the lanes of one integer (SWAR). Each lane is biased so
    that a majority carries into its top bit.
    """
    hash_counts = np.bincount(cell_ids, minlength=n_cells)
    lane_width = next(
        bits for bits in (8, 16, 32, 64) if hash_counts.max(initial=0) < (1 << bits) - 1
    )
    low_bit_mask = np.uint64(sum(1 << shift for shift in range(0, 64, lane_width)))
    bias = (
        np.uint64(1 << lane_width - 1) - (hash_counts // 2 + 1).view(np.uint64)
    ) * low_bit_mask
    majorities = np.zeros(n_cells, np.uint64)
    for bit in range(lane_width):
        counters = bias.copy()
        np.add.at(counters, cell_ids, hashes >> bit & low_bit_mask)
        majorities |= (counters >> lane_width - 1 & low_bit_mask) << bit
    return majorities
