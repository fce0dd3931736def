"""Test histogram-based bin packing against an item-by-item reference implementation."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.llm import queries
from bomlens.llm.bin_packing import best_fit_decreasing, pack_into_bins
from bomlens.llm.ordered_set import OrderedSet
from bomlens.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    read_corpus_rows,
)


def reference_bin_packing(sizes: list[int], capacity: int) -> list[int]:
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        _, bin_id = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (bin_id == len(free_space))
        free_space[bin_id] -= size
        assignments.append(bin_id)
    return assignments


def compute_shard_loads(rows) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return totals


def assert_well_formed(actual, input_rows):
    """Assert that sizes and checksums match, slots are contiguous, and duplicate texts share a shard."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in input_rows]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in actual) == expected
    slots_by_shard = defaultdict(list)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.text_crc32, row.shard) for row in actual}) == len(
        {text for _, text in encoded}
    )


def test_ordered_set_stays_balanced_and_pops_ceiling():
    tree = OrderedSet()
    keys = set(range(0, 4000, 2))
    rng = random.Random(1)
    for key in sorted(keys):
        tree.add(key)
    assert tree.height <= 12
    for bound in rng.choices(range(4100), k=1900):
        ceiling = min((key for key in keys if key >= bound), default=None)
        assert tree.pop_ceiling(bound) == ceiling
        keys.discard(ceiling)
    assert tree.height <= 1.45 * len(keys).bit_length()


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80), st.integers(1, 60))
def test_histogram_packing_matches_per_item_reference(sizes, capacity):
    placements = best_fit_decreasing(Counter(sizes), capacity)
    assert [
        run.bin for run in placements for _ in range(run.count)
    ] == reference_bin_packing(sizes, capacity)


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), max_size=60), st.integers(1, 9))
def test_all_items_fit_in_fixed_bin_count(sizes, num_bins):
    placements = pack_into_bins(Counter(sizes), num_bins)
    assert sum(run.count for run in placements if run.bin < num_bins) == len(sizes)


def test_fixed_capacity_with_many_equal_sizes(spark, as_if_large):
    texts = [f"{i:04}" + "x" * (i % 2 * 5) for i in range(2600)]
    actual = assign_shards(
        documents(spark, assign_doc_ids(texts)), capacity=100
    ).collect()
    assert_well_formed(actual, assign_doc_ids(texts))
    sizes = sorted((len(text) + 8 for text in texts), reverse=True)
    assert Counter((row.size, row.shard) for row in actual) == Counter(
        zip(sizes, reference_bin_packing(sizes, 100))
    )


def test_edge_case_rows_and_oversized_groups(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 300_000,
        *["copy " * 40] * 300,
        *(str(i) * 9 for i in range(600)),
    ]
    rows = [*assign_doc_ids(texts), (None, "no id"), (5, "word"), (5, "another")]
    docs = documents(spark, rows)
    assignment = assign_shards(docs, shards=6)
    actual = assignment.collect()
    assert_well_formed(actual, rows)
    long_doc_load, duplicates_load, *rest = sorted(
        compute_shard_loads(actual).values(), reverse=True
    )
    assert (long_doc_load, duplicates_load, len(rest)) == (
        1_500_008,
        300 * 208,
        4,
    ) and max(rest) - min(rest) < 60

    write_shards(docs, assignment, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert {(row.shard, row.slot) for row in written} == {
        (row.shard, row.slot) for row in actual
    }
    assert Counter(
        (row.document.doc_id, row.document.text) for row in written
    ) == Counter(rows)


def test_custom_group_key_empty_input_and_invalid_arguments(spark):
    docs = documents(
        spark,
        [
            (doc_id, "text", None, source)
            for doc_id, source in enumerate(["a", None, "a", None])
        ],
    )
    actual = assign_shards(docs, shards=2, group=F.col("source")).collect()
    assert {(row.doc_id % 2, row.shard) for row in actual} == {(1, 0), (0, 1)}
    assert assign_shards(documents(spark, []), shards=3).collect() == []
    with pytest.raises(InputError, match="either"):
        assign_shards(docs, capacity=5, shards=5)


def test_shards_query(spark, medium_dir):
    actual = queries.packed_shards(spark, medium_dir).collect()
    assert_well_formed(actual, read_corpus_rows(medium_dir))
    sizes = compute_shard_loads(actual)
    assert sorted(sizes) == list(range(24)) and min(sizes.values()) > 0.99 * max(
        sizes.values()
    )
