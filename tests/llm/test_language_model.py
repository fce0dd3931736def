"""Tests for the hidden Markov model against brute-force path enumeration and on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from bomlens.llm import queries
from bomlens.llm.hidden_markov import HiddenMarkovModel
from bomlens.llm.language_model import ModelSettings, train_and_score
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    assign_doc_ids,
    make_random_text,
    read_corpus_rows,
    words,
)


def assert_base_scores_correct(actual, rows, is_held_out):
    tokenized = [
        (doc_id, [*words(ascii_lower(text)), None]) for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            score,
        )
        for doc_id, tokens in tokenized
        for score in [
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            )
        ]
    ]
    actual, expected = (
        sorted(results, key=lambda row: str(tuple(row[:5])))
        for results in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_likelihoods_and_expected_counts_match_brute_force():
    rng = np.random.default_rng(1)
    hmm = HiddenMarkovModel.from_counts(rng.random((3, 1 + 3 + 4)), np.zeros(4))
    sequences = [[2], [0, 3, 3, 1, 0], [1, 2], [3, 0, 1, 1, 2]]
    log_likelihoods, counts = [], np.zeros((3, 8))
    for sequence in sequences:
        likelihood, weighted_counts = 0, np.zeros((3, 8))
        for path in product(range(3), repeat=len(sequence)):
            path_prob = hmm.start[path[0]] * hmm.emission[path, sequence].prod()
            path_prob *= math.prod(
                hmm.transition[state_pair] for state_pair in pairwise(path)
            )
            count_indices = [
                (path[0], 0),
                *((a, 1 + b) for a, b in pairwise(path)),
                *zip(path, np.add(sequence, 4)),
            ]
            np.add.at(weighted_counts, tuple(zip(*count_indices)), path_prob)
            likelihood += path_prob
        log_likelihoods.append(math.log10(likelihood))
        counts += weighted_counts / likelihood
    packed = np.concatenate(sequences), np.array([0, 1, 6, 8]), np.array([1, 5, 2, 5])
    assert hmm.log10_likelihoods(*packed) == pytest.approx(log_likelihoods)
    assert hmm.expected_counts(*packed) == pytest.approx(counts)


def test_model_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(2)
    topics = [make_random_text(rng, 30).split() for _ in range(2)]
    rows = assign_doc_ids(
        " ".join(rng.choices(topics[doc_id % 2], k=40)) for doc_id in range(200)
    )
    settings = ModelSettings(states=4, iterations=5, common_words=40, ending_classes=64)
    model, _ = train_and_score(documents(spark, rows), F.lit(False), settings)
    single_partition_model, _ = train_and_score(
        documents(spark, rows, partitions=1), F.lit(False), settings
    )
    assert single_partition_model.chain.emission == pytest.approx(model.chain.emission)
    texts = " ".join(topics[0] + topics[1]), " ".join(
        word for pair in zip(*topics) for word in pair
    )
    grouped, interleaved = sorted(
        model.score(documents(spark, assign_doc_ids(texts))).collect()
    )
    assert grouped.base_score == pytest.approx(interleaved.base_score)
    assert grouped.score > grouped.base_score > interleaved.score


def test_single_state_with_unigram_emissions_matches_base_model(spark):
    rng = random.Random(3)
    docs = documents(
        spark,
        assign_doc_ids(
            " ".join(rng.choices(make_random_text(rng, 4).split(), k=50))
            for _ in range(40)
        ),
    )
    settings = ModelSettings(states=1, iterations=0, common_words=10, ending_classes=1)
    model, _ = train_and_score(docs, F.col("doc_id") < 10, settings)
    unigram_hmm = replace(
        model.chain, emission=model.symbol_weights[None] / model.symbol_weights.sum()
    )
    actual = replace(model, chain=unigram_hmm).score(docs).collect()
    assert [row.score for row in actual] == pytest.approx(
        [row.base_score for row in actual]
    )


def test_base_scores_match_reference_on_edge_cases(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        "Word WORD É é </s>",
        make_random_text(random.Random(4), 60_000),
    ]
    rows = [
        *assign_doc_ids(texts + texts[:-1]),
        (None, "no id"),
        (5, "word"),
        (21, "unseen words"),
    ]
    actual = train_and_score(
        documents(spark, rows), F.col("doc_id") > 8, ModelSettings(iterations=1)
    )[1].collect()
    assert_base_scores_correct(
        actual, rows, lambda doc_id: doc_id is not None and doc_id > 8
    )


@pytest.mark.parametrize("rows", [[], [(1, "all held out")]])
def test_handles_empty_training_set(spark, rows):
    actual = train_and_score(
        documents(spark, rows), F.lit(True), ModelSettings(iterations=1)
    )[1].collect()
    assert_base_scores_correct(actual, rows, lambda doc_id: True)


def test_scores_query_beats_unigram_baseline_on_held_out_text(spark, medium_dir):
    actual = queries.language_model_scores(spark, medium_dir).collect()
    assert_base_scores_correct(
        actual,
        read_corpus_rows(medium_dir),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2,
    )
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )
