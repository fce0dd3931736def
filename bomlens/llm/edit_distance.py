"""Levenshtein distance (single-character insertions, deletions and substitutions) and threshold checks."""

from __future__ import annotations

from bisect import bisect_left
from itertools import repeat, starmap

_ANCHOR_LENGTH = 8
# Long enough to make chance matches unlikely.
_LONG_ANCHOR_LENGTH = 16
_ANCHOR_SEARCH_WINDOW = 64
_BLOCK_COLUMNS = 128


def within_edits(one: str, other: str, allowed: int) -> bool:
    """Return whether the edit distance is at most `allowed`. The result is exact.

    The common prefix and suffix are stripped, and cheap bounds resolve most pairs before the distance is computed.
    """
    if abs(len(one) - len(other)) > allowed:
        return False
    one, other = _strip_common_affixes(one, other)
    if plainly_within_edits(one, other, allowed):
        return True
    gaps = _find_alignment_gaps(one, other, _LONG_ANCHOR_LENGTH)
    if (
        _gap_replacement_cost(gaps) <= 4 * allowed
        and sum(starmap(edit_distance, gaps)) <= allowed
    ):
        return True
    return _is_within_banded_distance(
        *sorted((one, other), key=len, reverse=True), allowed
    )


def plainly_within_edits(one: str, other: str, allowed: int) -> bool:
    """Return whether a fast greedy alignment needs at most `allowed` edits. May give false negatives."""
    return (
        _gap_replacement_cost(
            _find_alignment_gaps(*_strip_common_affixes(one, other), _ANCHOR_LENGTH)
        )
        <= allowed
    )


def edit_distance(one: str, other: str) -> int:
    """Compute the Levenshtein distance with Myers's bit-vector algorithm (1999), using big integers as DP columns."""
    longer, shorter = sorted((one, other), key=len, reverse=True)
    if not shorter:
        return len(longer)
    masks: dict[str, int] = {}
    _add_position_masks(masks, longer, 0)
    vp, vn = _advance_bit_vectors(
        masks, len(longer), (1 << len(longer)) - 1, 0, shorter
    )
    return len(shorter) + _distance_delta(vp, vn, len(longer))


def _is_within_banded_distance(longer: str, shorter: str, allowed: int) -> bool:
    """Check the threshold with a banded `edit_distance`, limiting each block of columns to the reachable rows.

    Distances never decrease along a diagonal, so this exits early once the final cell's diagonal exceeds `allowed`.
    """
    length_diff = len(longer) - len(shorter)
    block_size = max(_BLOCK_COLUMNS, allowed // 8)
    slack = (allowed - length_diff) // 2
    masks: dict[str, int] = {}
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(shorter), block_size):
        stop, shift = (
            min(start + block_size, len(shorter)),
            max(start - length_diff - slack, 0) - top,
        )
        new_rows = longer[bottom : stop + length_diff + slack]
        _add_position_masks(masks, new_rows, bottom - top)
        vp |= (1 << len(new_rows)) - 1 << bottom - top
        top_distance += _distance_delta(vp, vn, shift) + stop - start
        masks = {
            char: shifted for char, mask in masks.items() if (shifted := mask >> shift)
        }
        top, bottom = top + shift, bottom + len(new_rows)
        vp, vn = _advance_bit_vectors(
            masks, bottom - top, vp >> shift, vn >> shift, shorter[start:stop]
        )
        if top_distance + _distance_delta(vp, vn, stop + length_diff - top) > allowed:
            return False
    return True


def _add_position_masks(masks: dict[str, int], text: str, offset: int) -> None:
    for position, char in enumerate(text, offset):
        masks[char] = masks.get(char, 0) | 1 << position


def _advance_bit_vectors(
    masks: dict[str, int], n_rows: int, vp: int, vn: int, text: str
) -> tuple[int, int]:
    """Advance the positive (`vp`) and negative (`vn`) vertical delta vectors by one column per character of `text`."""
    row_mask = (1 << n_rows) - 1
    for matches in map(masks.get, text, repeat(0)):
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp_shifted = (vn | (d0 | vp) ^ row_mask) << 1 | 1
        vp = ((d0 & vp) << 1 | (d0 | hp_shifted) ^ row_mask) & row_mask
        vn = d0 & hp_shifted
    return vp, vn & row_mask


def _distance_delta(vp: int, vn: int, n_rows: int) -> int:
    return (vp & (1 << n_rows) - 1).bit_count() - (vn & (1 << n_rows) - 1).bit_count()


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    """Strip the common prefix and suffix. The remainders are returned reversed."""
    one, other = _strip_common_prefix(one, other)
    return _strip_common_prefix(one[::-1], other[::-1])


def _strip_common_prefix(one: str, other: str) -> tuple[str, str]:
    prefix_length = bisect_left(
        range(1, len(one) + 1),
        True,
        key=lambda length: not other.startswith(one[:length]),
    )
    return one[prefix_length:], other[prefix_length:]


def _find_alignment_gaps(
    one: str, other: str, anchor_length: int
) -> list[tuple[str, str]]:
    """Greedily match anchors from `one` to nearby positions in `other`, and return the unmatched gaps."""
    gaps, one_pos, other_pos = [], 0, 0
    for start in range(0, len(one), anchor_length):
        anchor = one[start : start + anchor_length]
        match_pos = other.find(
            anchor, other_pos, other_pos + 4 * (start - one_pos) + _ANCHOR_SEARCH_WINDOW
        )
        if match_pos >= 0:
            if start > one_pos or match_pos > other_pos:
                gaps.append((one[one_pos:start], other[other_pos:match_pos]))
            one_pos = start + len(anchor)
            other_pos = match_pos + len(anchor)
    return [*gaps, (one[one_pos:], other[other_pos:])]


def _gap_replacement_cost(gaps: list[tuple[str, str]]) -> int:
    return sum(max(len(left), len(right)) for left, right in gaps)
