"""Tests for the helpers shared by the corpus operators."""

from __future__ import annotations

import operator
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bomlens.llm.arrays import chunks, hash_words, split_words
from bomlens.llm.expressions import prefix_scan
from bomlens.llm.shingles import hash_shingles
from bomlens.llm.simhash import Features, normalise
from bomlens.llm.storage import keeping_only_result, store
from tests.llm.corpora import words

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@settings(deadline=None)
@given(
    st.lists(
        st.text("a\x00é \t\n\x0b\x1c\x85\xa0", max_size=40)
        | st.text("ab", max_size=20),
        max_size=9,
    )
)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    tokens, counts = split_words(pa.array(texts, pa.string()))
    assert tokens.to_pylist() == [word for text in texts for word in words(text)]
    assert counts.tolist() == [len(words(text)) for text in texts]
    hashes = hash_words(tokens).tolist()
    assert (
        len(set(hashes))
        == len(set(zip(tokens.to_pylist(), hashes)))
        == len(tokens.unique())
    )


def test_chunks_preserve_rows_and_respect_max_bytes_excluding_first_row():
    texts = ["a" * length for length in (0, 400, 400, 5000, 0, 400, 400, 400)]
    text_chunks = [
        chunk["text"].to_pylist()
        for chunk in chunks(iter([pa.record_batch({"text": texts})]), max_bytes=1000)
    ]
    assert sum(text_chunks, []) == texts and all(
        sum(map(len, chunk[1:])) <= 1000 for chunk in text_chunks
    )


@pytest.mark.parametrize("texts", [[""], [" ", "\n"]])
def test_shingling_and_simhash_handle_chunks_without_words(texts):
    assert hash_shingles(pa.array(texts), 4)[1].tolist() == [0] * len(texts)
    assert Features(normalise(pa.array(texts)), 8).blocks().shape == (len(texts), 8)


def test_prefix_scan_computes_running_totals_across_array_lengths(spark):
    arrays = [list(range(1, length + 1)) for length in range(35)]
    df = spark.createDataFrame(list(zip(arrays)), "numbers array<int>")
    actual = df.select(prefix_scan(F.col("numbers"), operator.add)).collect()
    assert [row[0] for row in actual] == [
        list(accumulate(numbers)) for numbers in arrays
    ]


def test_keeping_only_result_deletes_intermediate_files_and_restores_config(spark):
    intermediate_files = []
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)

    @keeping_only_result
    def double_ids():
        intermediate_df = store(spark.range(3), "passing")
        intermediate_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df.selectExpr("2 * id AS id")

    assert sorted(row.id for row in double_ids().collect()) == [0, 2, 4]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting
