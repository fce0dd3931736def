"""Vectorised byte-pair encoding (BPE) merges for batches of text pieces."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np

from bomlens.llm.arrays import distinct, concat_ranges

NO_MERGE = np.iinfo(np.int32).max
# Matrix merging takes up to one iteration per column, so longer pieces use an equivalent heap-based merge.
_MAX_MATRIX_WIDTH = 512
_WIDTH_STEP = 4
# 2^64 divided by the golden ratio, for multiplicative hashing.
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """An open-addressing hash table mapping a pair of adjacent token ids to the merged token's id (its rank)."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._bits = (4 * len(keys) + 1).bit_length()
        # Linear probing: insert keys in home slot order, each into the first free slot at or after its home slot.
        order = np.argsort(self._home(keys), kind="stable")
        positions = np.arange(len(keys))
        slots = np.maximum.accumulate(self._home(keys[order]) - positions) + positions
        self._keys = np.full(slots.max(initial=1 << self._bits) + 2, -1, np.int64)
        self._merged = np.full(len(self._keys), NO_MERGE, np.int32)
        self._keys[slots], self._merged[slots] = keys[order], merged[order]

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of left and right ids, or NO_MERGE if there is none."""
        keys = left.astype(np.int64).ravel() << 32 | right.ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        slot_keys = self._keys[slots]
        while len(pending := pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]):
            slots[pending] += 1
            slot_keys = self._keys[slots[pending]]
        return self._merged[slots].reshape(left.shape)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces of `data` delimited by `offsets`, returning the token ids and the token count per piece."""
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        widths = -(-counts // _WIDTH_STEP) * _WIDTH_STEP
        for width in distinct(widths[(counts > 1) & (widths <= _MAX_MATRIX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            matrix = np.full((len(bucket), width), NO_MERGE, np.int32)
            matrix[np.arange(width) < counts[bucket, None]] = ids[
                concat_ranges(starts[bucket], counts[bucket])
            ]
            matrix = self._merge_rows(matrix)
            counts[bucket] = (matrix != NO_MERGE).sum(axis=1)
            ids[concat_ranges(starts[bucket], counts[bucket])] = matrix[
                matrix != NO_MERGE
            ]
        if len(long_pieces := np.flatnonzero(widths > _MAX_MATRIX_WIDTH)):
            merges = dict(
                zip(
                    self._keys[self._keys >= 0].tolist(),
                    self._merged[self._keys >= 0].tolist(),
                )
            )
            for piece in long_pieces:
                tokens = _merge_by_heap(
                    ids[offsets[piece] : offsets[piece + 1]].tolist(), merges
                )
                ids[starts[piece] : starts[piece] + len(tokens)], counts[piece] = (
                    tokens,
                    len(tokens),
                )
        return ids[concat_ranges(starts, counts)], counts

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER >> (64 - self._bits)
        ).view(np.int64)

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Repeatedly merge the leftmost lowest-rank pair in each row, shrinking the matrix by one column each time.

        Rows with no remaining merges are moved to the result. Padding both ends gives each token two neighbours,
        and only the two pairs adjacent to a merge are looked up again.
        """
        result = np.full_like(matrix, NO_MERGE)
        rows = np.arange(len(matrix))
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=NO_MERGE)
        ranks = self.lookup(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            merge_columns = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_columns]
            has_merge = merged != NO_MERGE
            result[rows[~has_merge], : tokens.shape[1] - 2] = tokens[~has_merge, 1:-1]
            rows = rows[has_merge]
            merge_columns = merge_columns[has_merge]
            merged = merged[has_merge]
            tokens = _delete_cells(tokens[has_merge], merge_columns)
            ranks = _delete_cells(ranks[has_merge], merge_columns)
            indices = np.arange(len(rows))
            tokens[indices, merge_columns] = merged
            ranks[indices, merge_columns - 1] = self.lookup(
                tokens[indices, merge_columns - 1], merged
            )
            ranks[indices, merge_columns] = self.lookup(
                merged, tokens[indices, merge_columns + 1]
            )
        return result


def _delete_cells(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Delete the cell at the given column of each row, shifting later cells left."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < columns[:, None], matrix[:, :-1], matrix[:, 1:]
    )


def _merge_by_heap(ids: list[int], merges: Mapping[int, int]) -> list[int]:
    """Merge one long piece in O(n log n) time, keeping tokens in a linked list and skipping stale heap entries."""
    tokens = [NO_MERGE, *ids, NO_MERGE]
    prev_index = list(range(-1, len(tokens) - 1))
    next_index = list(range(1, len(tokens) + 1))

    def get_pair_rank(left: int) -> int | None:
        return merges.get(tokens[left] << 32 | tokens[next_index[left]])

    heap = [
        rank << 32 | left
        for left in range(1, len(ids))
        if (rank := get_pair_rank(left)) is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, left = divmod(heapq.heappop(heap), 1 << 32)
        if get_pair_rank(left) != rank:
            continue
        right = next_index[left]
        tokens[left], tokens[right] = rank, NO_MERGE
        next_index[left], prev_index[next_index[right]] = next_index[right], left
        for position in (prev_index[left], left):
            if (rank := get_pair_rank(position)) is not None:
                heapq.heappush(heap, rank << 32 | position)
    return [token for token in tokens if token != NO_MERGE]
