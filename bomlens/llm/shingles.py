"""Vectorised word shingling: hashed shingle sets for sketching and exact sets for verification."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bomlens.llm.arrays import (
    distinct,
    hash_words,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_bounds,
    split_words,
)

_MATRIX_CELLS = 1 << 22


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated, and the number of hashes per text."""
    words, counts = split_words(pc.ascii_lower(texts))
    hashes, counts = _build_shingles(
        hash_words(words), counts, width, lambda start, word: mix64(start) + word
    )
    hash_sets = [
        distinct(hashes[start:stop])
        for start, stop in pairwise(counts_to_offsets(counts).tolist())
    ]
    return np.concatenate(hash_sets), np.array(
        [len(hash_set) for hash_set in hash_sets], np.int64
    )


def compute_overlap_sizes(
    texts: pa.Array, width: int, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return exact shingle intersection and union sizes between the texts indexed by `rows` and by `columns`.

    Shingles are dictionary-encoded rather than hashed. Those shared by multiple texts form an incidence
    matrix, which is multiplied by its transpose in chunks to bound memory use.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    encoded_shingles, counts = _build_shingles(
        word_ids, counts, width, _dictionary_encode_pairs
    )
    shingle_ids, text_ids = np.divmod(
        distinct(encoded_shingles * len(texts) + counts_to_run_ids(counts)), len(texts)
    )
    set_sizes = np.bincount(text_ids, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    shared_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_ids = text_ids[is_shared[shingle_ids]]

    intersection_sizes = np.zeros((len(rows), len(columns)), np.int64)
    for start, stop in pairwise(
        run_bounds(shared_ids // (_MATRIX_CELLS // len(texts) + 1))
    ):
        incidence = np.zeros(
            (len(texts), shared_ids[stop - 1] - shared_ids[start] + 1), np.float32
        )
        incidence[text_ids[start:stop], shared_ids[start:stop] - shared_ids[start]] = 1
        intersection_sizes += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return (
        intersection_sizes,
        set_sizes[rows, None] + set_sizes[columns] - intersection_sizes,
    )


def _build_shingles(
    words: np.ndarray,
    counts: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingles and per-text counts. Zero padding gives a non-empty text under `width` words one shingle."""
    offsets = counts_to_offsets(counts + width - 1)
    padded = np.zeros(offsets[-1] + width, words.dtype)
    padded[concat_ranges(offsets[:-1], counts)] = words
    shingles = padded[: offsets[-1]]
    for step in range(1, width):
        shingles = combine(shingles, padded[step : offsets[-1] + step])
    counts = np.maximum(counts - width + 1, counts > 0)
    return shingles[concat_ranges(offsets[:-1], counts)], counts


def _dictionary_encode_pairs(start: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (
        pa.array(start << 32 | word)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
