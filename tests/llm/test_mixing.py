"""Tests for source mixing against a sequential Sainte-Lague apportionment reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from bomlens.llm import queries
from bomlens.llm.apportionment import allocate_sainte_lague
from bomlens.llm.mixing import MixSettings, mix_sources
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    make_random_text,
    read_corpus_rows,
    words,
)


def reference_mixing_targets(rows) -> dict:
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(words(text))
    weights = {
        source: n % 3 + 1
        for n, source in enumerate(
            sorted(word_counts, key=lambda name: (name is None, name))
        )
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (word_counts.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 3 * word_counts[source]
            for source in uncapped
            if uncapped[source] * words_per_weight > 3 * word_counts[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * words_per_weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_sainte_lague_allocates_seats_in_quotient_order(spark, as_if_large):
    parties = [
        ("a", 530, 9000),
        ("b", 240, 9000),
        ("c", 240, 9000),
        ("d", 900, 7),
        ("e", 1, 9000),
        ("f", 0, 9000),
    ]
    seat_counts, expected = Counter(), []
    for seat in range(3000):
        eligible = [
            (-Fraction(votes, 2 * seat_counts[name] + 1), name)
            for name, votes, max_seats in parties
            if seat_counts[name] < max_seats
        ]
        winner = min(eligible)[1]
        expected.append((seat, winner, seat_counts[winner]))
        seat_counts[winner] += 1
    parties_df = spark.createDataFrame(
        parties, "party string, votes long, max_seats long"
    )
    assert (
        sorted(map(tuple, allocate_sainte_lague(parties_df, 3000).collect()))
        == expected
    )


def test_mix_sources_handles_edge_cases(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["Z", "é", "😀", None]
    rows = [
        (doc_id, make_random_text(rng, rng.randint(1, 60)), None, rng.choice(sources))
        for doc_id in range(300)
    ]
    rows += [
        (doc_id, text, None, "odd")
        for doc_id, text in assign_doc_ids(EDGE_CASE_TEXTS, 300)
    ]
    rows += [
        (400, "", None, "empty"),
        (401, make_random_text(rng, 9000), None, "hot"),
        (None, "no id", None, "Z"),
        rows[0],
    ]
    docs = documents(spark, rows)
    settings = MixSettings(block_words=16, shard_blocks=100)
    targets = reference_mixing_targets(rows)
    mix = mix_sources(docs, (1, 2, 3), settings)
    actual = mix.documents.collect()
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source and row.size]
        assert abs(sum(row.taken for row in source_rows) - target) <= 16
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1
        repeats = [row.taken / row.size for row in source_rows] or [0]
        assert max(repeats) <= min(3, min(repeats) + 1)

    quotas = defaultdict(Counter)
    for shard, source, blocks in mix.quotas().collect():
        quotas[shard][source] = blocks
    for shard in range(len(quotas) - 1):
        assert quotas[shard].total() == 100
        assert all(
            abs(quotas[shard][name] - 100 * targets[name] / sum(targets.values())) < 2
            for name in targets
        )

    words_by_doc = Counter()
    words_by_block = Counter()
    sampled_words = Counter()
    for segment in mix.pieces().collect():
        words_by_doc[segment.doc_id] += segment.word_to - segment.word_from
        words_by_block[segment.seat] += segment.word_to - segment.word_from
    for row in actual:
        sampled_words[row.doc_id] += row.taken
    assert words_by_doc == sampled_words and sum(
        size != 16 for size in words_by_block.values()
    ) <= len(targets)

    whole_docs = mix.whole_documents(docs)
    assert whole_docs.columns == docs.columns
    expected_copies = Counter(
        {
            row.doc_id: int(sampled_words[row.doc_id] / row.size + 0.5)
            for row in actual
            if row.size
        }
    )
    assert Counter(row.doc_id for row in whole_docs.collect()) == expected_copies
    repartitioned_result = mix_sources(
        documents(spark, rows[::-1], partitions=5), (1, 2, 3), settings
    ).documents.collect()
    assert Counter(repartitioned_result) == Counter(actual)


def test_source_weights_set_proportions_and_seed_changes_sample(spark):
    docs = documents(
        spark,
        [
            (doc_id, "two words", None, ["a", None, "unnamed"][doc_id % 3])
            for doc_id in range(300)
        ],
    )
    samples = []
    for seed in (1, 2):
        mix = mix_sources(
            docs,
            {"a": 3, None: 1},
            MixSettings(budget_share=0.2, block_words=2, seed=seed),
        )
        samples.append(mix.documents.filter("taken > 0").collect())
        assert Counter(row.source for row in samples[-1]) == {"a": 45, None: 15}
    assert {row.doc_id for row in samples[0]} != {row.doc_id for row in samples[1]}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus_samples_no_words(spark, rows):
    actual = mix_sources(documents(spark, rows), (1,)).documents.collect()
    assert [(row.target, row.taken) for row in actual] == [(0, 0)] * len(rows)


def test_source_mix_query_matches_reference_targets(spark, small_dir):
    rows = read_corpus_rows(small_dir)
    source_by_doc = {row[0]: row[3] for row in rows}
    targets = reference_mixing_targets(rows)
    sampled_words = Counter()
    for row in queries.source_mix(spark, small_dir).collect():
        assert row.target == pytest.approx(targets[source_by_doc[row.doc_id]])
        sampled_words[source_by_doc[row.doc_id]] += row.taken
    assert sampled_words == pytest.approx(targets, abs=128)
