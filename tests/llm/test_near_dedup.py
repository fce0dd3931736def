"""Tests for near-duplicate detection against an all-pairs reference, and for similarity sketch statistics."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from bomlens.llm import linking, queries
from bomlens.llm.components import connected_components
from bomlens.llm.linking import TILE_BYTES_SETTING
from bomlens.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_copies,
)
from bomlens.llm.similarity_sketch import EMPTY, band_keys, sketch_sets
from tests.faults import losing_shuffle_output
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    find_connected_components,
    assign_doc_ids,
    make_random_text,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def reference_near_dedup(rows, shingle_size: int) -> list[tuple]:
    def extract_shingles(text):
        tokens = corpora.words(corpora.ascii_lower(text))
        return {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
            if tokens
        }

    shingles = {doc_id: extract_shingles(text) for doc_id, text, *_ in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingles, edges).items()
    )


@pytest.mark.parametrize("union", [5, 10, 50, 1000])
def test_sketches_are_dense_and_give_unbiased_low_variance_estimates(union):
    trials = 400
    sketch_size = 175
    subset_size = union * 4 // 5
    elements = np.random.default_rng(union).integers(
        0, 2**64, (trials, union), np.uint64
    )
    union_sketches = sketch_sets(elements.ravel(), np.full(trials, union), sketch_size)
    subset_sketches = sketch_sets(
        elements[:, :subset_size].ravel(), np.full(trials, subset_size), sketch_size
    )
    jaccard_estimates = (union_sketches == subset_sketches).mean(axis=1)
    assert (subset_sketches != EMPTY).all()
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert jaccard_estimates.std() < 1.1 * (0.8 * 0.2 / sketch_size) ** 0.5
    shared_bands = band_keys(union_sketches, 35) == band_keys(subset_sketches, 35)
    assert shared_bands.any(axis=1).all() and shared_bands.mean() == pytest.approx(
        0.8**5, abs=0.02
    )


def test_sketch_is_independent_of_batch_and_element_order():
    elements = np.arange(1, 40, dtype=np.uint64)
    singleton_sketch, empty_sketch, large_set_sketch = sketch_sets(
        elements, np.array([1, 0, 38]), 64
    )
    assert (singleton_sketch != EMPTY).all() and (empty_sketch == EMPTY).all()
    assert (
        large_set_sketch == sketch_sets(elements[:0:-1], np.array([38]), 64)[0]
    ).all()


def test_connected_components_on_permuted_path_and_star_with_max_id_hub(spark):
    path_nodes = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 600)),
    ]
    edges_df = spark.createDataFrame(
        [sorted(edge, reverse=True) for edge in edges * 2], "node long, parent long"
    )
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    assert dict(connected_components(edges_df).collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_skewed_buckets_match_reference_with_small_tiles(spark, as_if_large, configure):
    configure({TILE_BYTES_SETTING: "40000"})
    rng = random.Random(2)
    base, mutated, passage = (
        make_random_text(rng, 120),
        make_random_text(rng, 60),
        make_random_text(rng, 60),
    )
    texts = [replace_random_words(rng, base, rng.randint(1, 7)) for _ in range(120)]
    texts += [replace_random_words(rng, text, 1) for text in texts[:50]] + [
        texts[0]
    ] * 100
    texts += [mutated := replace_random_words(rng, mutated, 1) for _ in range(40)]
    texts += [f"{passage} {make_random_text(rng, 25)}" for _ in range(60)]
    rows = assign_doc_ids(rng.sample(texts, len(texts)))
    result_df = find_near_copies(
        documents(spark, rows), NearDedupSettings(shingle_words=4)
    )
    assert sorted(
        map(tuple, result_df.select(*COLUMNS).collect())
    ) == reference_near_dedup(rows, 4)


def test_skips_pairwise_comparison_of_documents_sharing_only_a_passage(
    spark, monkeypatch
):
    rng = random.Random(4)
    passage = make_random_text(rng, 84)
    texts = [f"{passage} {make_random_text(rng, 21)}" for _ in range(400)]
    # The passage has 80 shingles, so adding 20 words exactly meets the Jaccard threshold and adding 21 falls below it.
    rows = assign_doc_ids(
        [*texts, f"{texts[0]} more", passage, f"{passage} {make_random_text(rng, 20)}"]
    )
    original_compare = linking._compare
    node_counts = []

    def count_and_compare(assignments_df, *args):
        node_counts.append(assignments_df.select("node").distinct().count())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(linking, "_compare", count_and_compare)
    actual = find_near_copies(documents(spark, rows)).select(*COLUMNS).collect()
    assert sorted(map(tuple, actual)) == reference_near_dedup(rows, 5)
    assert {row.doc_id: row.component_id for row in actual if not row.kept} == {
        400: 0,
        402: 401,
    }
    pivot_pass_count, pairwise_pass_count = node_counts
    assert pivot_pass_count > 390 and pairwise_pass_count <= 4


def test_edge_cases_and_threshold_boundary_with_lost_shuffle_output(spark):
    rng = random.Random(3)
    long_text = make_random_text(rng, 100_000)
    at_threshold = make_random_text(rng, 14).split()
    below_threshold = make_random_text(rng, 18).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords\n",
        "two words more",
        "É",
        "é",
        "a " * 9,
        "a " * 50,
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 500),
        *map(
            " ".join,
            (at_threshold, at_threshold[:12], below_threshold, below_threshold[:15]),
        ),
    ]
    with losing_shuffle_output(spark):
        actual = (
            find_near_copies(documents(spark, assign_doc_ids(texts)))
            .select(*COLUMNS)
            .collect()
        )
    assert sorted(map(tuple, actual)) == reference_near_dedup(assign_doc_ids(texts), 5)
    assert [row.kept for row in sorted(actual)[-4:]] == [True, False, True, True]


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (3, "same text"),
        (3, "same text"),
        (None, "Same text"),
        (3, "other text"),
        (None, "alone"),
        (4, None),
    ]
    docs = documents(spark, rows)
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert sorted(
        ((row.doc_id, row.text) for row in result_df.collect()), key=str
    ) == sorted({*rows} - {rows[2]}, key=str)
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_copies_query_matches_reference(spark, small_dir):
    actual = queries.near_copies(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == reference_near_dedup(
        corpora.read_corpus_rows(small_dir), 4
    )
