"""Tests for binary fuse filters and exact deduplication across snapshots."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.llm import exact_dedup, queries
from bomlens.llm.exact_dedup import Snapshot, add_snapshot, find_exact_copies
from bomlens.llm.fuse_filter import FuseFilter
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_doc_ids


def reference_exact_dedup(rows) -> Counter:
    normalised_rows = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in rows
    ]

    def build_expected_row(doc_id, text):
        group_ids = [
            other_id for other_id, other_text in normalised_rows if other_text == text
        ]
        keep_id = min(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        return (
            doc_id,
            keep_id,
            len(group_ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )

    return Counter(build_expected_row(*row) for row in normalised_rows)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size + 500_000, np.uint64)
    serialised = FuseFilter.build(np.tile(keys[:size], 2)).to_bytes()
    matches = FuseFilter.from_bytes(serialised).may_contain(keys)
    assert matches[:size].all() and matches[size:].sum() < 25
    assert 8 * len(serialised) < 19 * size + 5000


def test_batched_dedup_matches_reference_on_edge_cases(spark, as_if_large):
    long_text = "long " * 300_000
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a \t\nb",
        "a\rb",
        " a b",
        "A b",
        "a b",
        long_text,
        long_text + "x",
        long_text + "\n",
    ]
    rows = [
        *assign_doc_ids(texts + ["hot"] * 20 + texts[::-1]),
        (None, "a b"),
        (None, "only"),
        (5, "word"),
        (5, "other"),
    ]
    assert Counter(
        map(tuple, find_exact_copies(documents(spark, rows), batches=3).collect())
    ) == reference_exact_dedup(rows)


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "sha256", lambda text: F.left(text, F.lit(1)).cast("binary")
    )
    monkeypatch.setattr(exact_dedup, "KEYS_PER_FILTER", 2)
    rows = assign_doc_ids(str(number % 70) for number in range(100))
    actual = find_exact_copies(documents(spark, rows)).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        row[:4] for row in reference_exact_dedup(rows)
    )


def test_earlier_snapshot_takes_precedence_and_is_immutable(spark, tmp_path):
    first = add_snapshot(
        documents(spark, [(7, "old"), (8, "old"), (9, "gone")]),
        [],
        str(tmp_path / "first"),
    )
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    batch_df = documents(spark, [(1, "old"), (3, "new"), (2, "new")])
    second = add_snapshot(
        batch_df, [Snapshot(spark, first.path)], str(tmp_path / "second")
    )
    decisions = {
        row.doc_id: (row.keep_id, row.seen_before)
        for row in second.decisions().collect()
    }
    assert decisions == {1: (7, True), 2: (2, False), 3: (2, False)}
    assert original_files == {
        path: path.read_bytes() for path in (tmp_path / "first").rglob("*.parquet")
    }
    with pytest.raises(InputError, match="never replaced"):
        add_snapshot(batch_df, [], first.path)
    with pytest.raises(InputError, match="not a finished snapshot"):
        Snapshot(spark, str(tmp_path)).texts()


def test_empty_corpus_returns_no_rows(spark):
    assert find_exact_copies(documents(spark, [])).collect() == []


def test_exact_copies_query_matches_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(
        map(tuple, queries.exact_copies(spark, medium_dir).collect())
    ) == sorted(expected)
