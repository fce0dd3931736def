"""Arrow and NumPy helpers for code that runs inside tasks. Ragged data is stored as a flat array plus counts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bomlens.tasks import Batches

CHUNK_BYTES = 2 << 20
# Small enough for a chunk's arrays to fit in the CPU cache.
CACHED_BYTES = 1 << 18
_ROW_BYTES = 64
# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunks(
    batches: Batches, column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks with at most `max_bytes` of `column`, not counting each chunk's first row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        for start, stop in pairwise(run_bounds(cumulative_bytes // max_bytes)):
            yield batch.slice(start, stop - start)


def run_bounds(values: np.ndarray) -> list[int]:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return (
        [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if len(values)
        else [0]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values, ascending. Sorting is several times faster than the hash table of `np.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        (sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all strings as one flat array, along with the string offsets."""
    large_binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat bytes and offsets. The inverse of `flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def distinct_per_row(matrix: np.ndarray) -> pa.ListArray:
    """Deduplicate each row of a uint64 matrix, returning lists of Spark's signed longs."""
    sorted_rows = np.sort(matrix.view(np.int64), axis=1)
    is_first = np.ones(matrix.shape, bool)
    is_first[:, 1:] = sorted_rows[:, 1:] != sorted_rows[:, :-1]
    return list_array(sorted_rows[is_first], is_first.sum(axis=1))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and the word count per text."""
    parts = pc.ascii_split_whitespace(texts)
    tokens = parts.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    counts = pc.list_value_length(parts).to_numpy().astype(np.int64)
    if is_word.all():
        return tokens, counts
    return tokens.filter(is_word), np.diff(
        counts_to_offsets(is_word)[counts_to_offsets(counts)]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a uint64 hash of each word."""
    data, offsets = flatten_to_bytes(words)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a uint64 hash of each non-empty byte span. Spans of up to 16 bytes are read as one or two integers."""
    padded = data.tobytes() + bytes(8)
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = mix64(
        uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    over_8 = np.flatnonzero(lengths > 8)
    hashes[over_8] = mix64(
        hashes[over_8] ^ uint64_windows[starts[over_8] + lengths[over_8] - 8]
    )
    over_16 = over_8[lengths[over_8] > 16]
    spans = zip(starts[over_16].tolist(), lengths[over_16].tolist())
    hashes[over_16] = np.fromiter(
        (xxhash.xxh3_64_intdigest(padded[i : i + size]) for i, size in spans), np.uint64
    )
    return hashes
