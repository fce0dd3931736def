"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

As with MinHash, two sketches match in a coordinate with probability equal to the Jaccard similarity of their
sets, and the number of matches satisfies Chernoff bounds for any set size. However, computing t coordinates
for n elements takes O(n + t log t) time instead of O(n t).
"""

from __future__ import annotations

import math

import numpy as np

from bomlens.llm.arrays import mix64, counts_to_run_ids

EMPTY = np.iinfo(np.uint64).max
# The round number is stored in the high bits, so values from earlier rounds are always smaller.
_ROUND_SHIFT = 48


def sketch_sets(
    elements: np.ndarray, counts: np.ndarray, size: int, seed: int = 0
) -> np.ndarray:
    """Return a sketch of `size` coordinates for each set of hashed elements. Only empty sets have EMPTY coordinates.

    In each of the first `size` rounds, every element is hashed to a bin and a value, and each bin keeps its
    minimum. In round `size` + j, all elements go to bin j, which guarantees that every bin is filled. A set is
    skipped once its bins are full, since later rounds can't change them. Rounds run in batches of doubling
    size, so the few small sets that need many rounds don't cost one pass per round.
    """
    sketches = np.full((len(counts), size), EMPTY)
    salts = mix64(mix64(np.arange(1, 2 * size + 1, dtype=np.uint64)) + np.uint64(seed))
    set_ids = counts_to_run_ids(counts)
    start_round = 0
    while len(elements):
        rounds = np.arange(
            start_round, min(max(2 * start_round, 1), 2 * size), dtype=np.uint64
        )
        hashes = mix64(elements ^ salts[rounds, None])
        bins = (hashes & 0xFFFFFFFF) * size >> 32
        bins[rounds >= size] = rounds[rounds >= size, None] - size
        values = rounds[:, None] << _ROUND_SHIFT | hashes >> (64 - _ROUND_SHIFT)
        np.minimum.at(
            sketches.reshape(-1),
            (set_ids * size + bins.view(np.int64)).ravel(),
            values.ravel(),
        )
        is_active = (sketches == EMPTY).any(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        start_round = start_round + len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per sketch and band by hashing the band number with the band's coordinates."""
    keys = np.arange(1, n_bands + 1, dtype=np.uint64)
    for coordinates in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = mix64(keys) + coordinates
    return keys


def bands_needed(
    similarity: float, rows_per_band: int, false_negative_rate: float
) -> int:
    """Return the minimum number of bands that meets `false_negative_rate` for pairs with the given similarity."""
    return (
        1
        if similarity == 1
        else math.ceil(
            math.log(false_negative_rate) / math.log1p(-(similarity**rows_per_band))
        )
    )
