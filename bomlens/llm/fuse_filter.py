"""Binary fuse filters (Graf and Lemire, 2022): static sets of 64-bit keys using about 18 bits per key.

Each key maps to three slots in three consecutive segments of a table, whose values XOR to its fingerprint.
There are no false negatives, and the false positive rate is 1 in 65,536.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from bomlens.llm.arrays import distinct, mix64

_FINGERPRINT = np.dtype("<u2")
_HEADER = np.dtype("<u4")
_ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    """An approximate membership filter. Create instances with `build` or `from_bytes`."""

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from uint64 keys, which may contain duplicates. On failure, retry with the next seed."""
        keys = distinct(keys)
        # Sizing formulas from the paper, for three slots per key.
        n = max(len(keys), 2)
        segment_length = 1 << min(18, int(math.log(n, 3.33) + 2.25))
        num_slots = n * max(1.125, 0.875 + 0.25 * math.log(1e6, n))
        num_segments = max(_ARITY, math.ceil(num_slots / segment_length))
        for seed in count():
            candidate = cls(
                seed,
                segment_length,
                np.zeros((num_segments + seed // 4) * segment_length, _FINGERPRINT),
            )
            if candidate._fill(keys):
                return candidate

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        """Deserialise a filter written by `to_bytes`."""
        seed, segment_length = np.frombuffer(data, _HEADER, 2).tolist()
        return cls(
            seed,
            segment_length,
            np.frombuffer(data, _FINGERPRINT, offset=2 * _HEADER.itemsize),
        )

    def to_bytes(self) -> bytes:
        """Serialise the seed, the segment length and the table."""
        return (
            np.array([self.seed, self.segment_length], _HEADER).tobytes()
            + self.table.tobytes()
        )

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask in which False means the key is definitely not in the set."""
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' slot indices, with shape (3, len(keys)), and their fingerprints."""
        segment_hash = mix64(keys + np.uint64(self.seed))
        offset_hash = mix64(~segment_hash)
        steps = np.arange(_ARITY, dtype=np.uint64)[:, None]
        segment = (segment_hash >> 32) * (
            len(self.table) // self.segment_length - _ARITY + 1
        ) >> 32
        slots = (segment + steps) * self.segment_length + (
            offset_hash >> 21 * steps
        ) % self.segment_length
        return slots.view(np.int64), segment_hash.astype(_FINGERPRINT)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign those slots in reverse. Return True on success."""
        slots, fingerprints = self._locate(keys)
        key_counts = np.bincount(slots.ravel(), minlength=len(self.table))
        key_index_sums = np.zeros(len(self.table), np.int64)
        np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(len(keys)), _ARITY))
        rounds = []
        changed_slots = np.arange(len(self.table))
        while len(singleton_slots := changed_slots[key_counts[changed_slots] == 1]):
            peeled, first_idx = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_idx]))
            changed_slots = slots[:, peeled].ravel()
            np.subtract.at(key_counts, changed_slots, 1)
            np.subtract.at(key_index_sums, changed_slots, np.tile(peeled, _ARITY))
        for peeled, assigned_slots in reversed(rounds):
            self.table[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.table[slots[:, peeled]]
            )
        return not key_counts.any()
