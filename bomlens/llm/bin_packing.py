"""Best-fit decreasing bin packing over a histogram of item sizes.

Items of the same size are interchangeable, and the best-fit bin remains the best fit as long as they still
fit. They can therefore be placed in bulk, so the cost depends on the number of distinct sizes and bins
rather than the number of items. The result is identical to placing the items one by one.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from bomlens.llm.ordered_set import OrderedSet

# Initial slack for the capacity search, as a fraction of the mean load.
_INITIAL_SLACK = 1e-5


class Placement(NamedTuple):
    """Assignment of `count` same-size items to a bin. `first` is the first item's index in descending size order."""

    first: int
    count: int
    size: int
    bin: int


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Place each item, largest first, in the bin with the least free space that fits it, or else in a new bin.

    Ties go to the oldest bin. An item larger than the capacity gets its own bin.
    """
    placements = []
    open_bins = OrderedSet()
    n_bins = 0
    n_placed = 0
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, bin_id = open_bins.pop_ceiling((size, 0)) or (
                max(capacity, size),
                n_bins,
            )
            count = min(remaining, free_space // size)
            placements.append(Placement(n_placed, count, size, bin_id))
            open_bins.add((free_space - count * size, bin_id))
            n_bins = max(n_bins, bin_id + 1)
            n_placed = n_placed + count
            remaining = remaining - count
    return placements


def pack_into_bins(histogram: Mapping[int, int], n_bins: int) -> list[Placement]:
    """Pack items with a capacity just large enough for `n_bins` bins, so that the loads are nearly equal.

    The capacity starts at the mean load plus a small slack, which doubles until the items fit.
    """
    mean_load = _mean_load(histogram, n_bins)
    slack = int(mean_load * _INITIAL_SLACK)
    while True:
        placements = best_fit_decreasing(histogram, mean_load + slack)
        if all(placement.bin < n_bins for placement in placements):
            return placements
        slack = max(1, 2 * slack)


def _mean_load(histogram: Mapping[int, int], n_bins: int) -> int:
    """Return the mean load, rounded up, of the bins left after giving each item above that mean its own bin."""
    total_size = sum(size * count for size, count in histogram.items())
    for size, count in sorted(histogram.items(), reverse=True):
        if size * n_bins <= total_size:
            break
        total_size = total_size - size * count
        n_bins = n_bins - count
    return -(-total_size // n_bins)
