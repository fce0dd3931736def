"""Tests for the BPE tokenizer and token statistics, using tiktoken as the reference."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bomlens.errors import InputError
from bomlens.llm import bpe, queries, token_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    make_random_text,
    read_corpus_rows,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE).read_bytes().splitlines()
    encoding = make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def assert_round_trip(tokenizer, expected_ids, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert [unpack_token_ids(ids) for ids in encoded.to_pylist()] == [
        expected_ids(text) for text in texts
    ]
    assert tokenizer.decode(encoded).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=60, deadline=None)
@given(
    texts=st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text("ab '\n\ts1."),
        max_size=8,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, expected_ids, texts):
    assert_round_trip(tokenizer, expected_ids, texts)


def test_whitespace_splitting_matches_tiktoken(tokenizer, expected_ids):
    spaces = [
        chr(code) for code in range(0x3001) if chr(code).isspace() or code < 0xA1
    ] + ["\u200b", "\ufeff"]
    assert_round_trip(
        tokenizer,
        expected_ids,
        [f"a {space}{space}b\n\n{space}! {space}" for space in spaces],
    )


def test_round_trips_varied_piece_lengths_and_special_token_strings(
    tokenizer, expected_ids
):
    rng = random.Random(1)
    runs = [
        char * length
        for char in "a =é"
        for length in (1, 2, 3, 7, 64, 511, 512, 513, 2000)
    ]
    assert_round_trip(
        tokenizer,
        expected_ids,
        [*runs, make_random_text(rng, 20_000).replace(" ", ""), "<|endoftext|>"],
    )


def test_ties_merge_leftmost_first_and_exact_matches_skip_merging():
    ranks = SINGLE_BYTE_RANKS | {b"aaa": 256, b"aa": 257, b"xyz": 258}
    texts = ["aaaa", "aaaaa", "a" * 1001, "xyz", "xyzz"]
    assert_round_trip(
        bpe.Tokenizer(ranks), make_tiktoken_encoding(ranks).encode_ordinary, texts
    )
    assert unpack_token_ids(
        bpe.Tokenizer(ranks).encode(pa.array(["aaaa"]))[0].as_py()
    ) == [256, 97]


def test_rejects_invalid_vocabulary_and_unknown_token_ids():
    with pytest.raises(InputError, match="single bytes"):
        bpe.Tokenizer({b"a": 0})
    with pytest.raises(InputError, match="not in the vocabulary"):
        bpe.Tokenizer(SINGLE_BYTE_RANKS).decode(
            pa.array([np.array([256], "<u4").tobytes()])
        )


def test_round_trips_edge_case_documents(spark, tokenizer, expected_ids):
    rows = [
        *assign_doc_ids(
            [*EDGE_CASE_TEXTS, make_random_text(random.Random(2), 400_000)]
        ),
        (None, "no id"),
        (5, "word"),
    ]
    encoded = bpe.encode_documents(
        documents(spark, rows), tokenizer, keep=["doc_id", "value", "n_tokens"]
    )
    decoded = bpe.decode_documents(encoded, tokenizer, keep=["*"])
    actual = [
        (
            r.doc_id,
            r.value,
            r.n_tokens,
            tuple(unpack_token_ids(r.token_ids)),
            bytes(r.decoded),
        )
        for r in decoded.collect()
    ]
    assert Counter(actual) == Counter(
        (
            doc_id,
            "own",
            len(expected_ids(text)),
            tuple(expected_ids(text)),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )
    assert bpe.encode_and_decode(documents(spark, []), tokenizer).collect() == []


def test_round_trip_query(spark, small_dir, expected_ids):
    def build_expected_row(doc_id, text, *_):
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = queries.token_round_trip(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        build_expected_row(*row) for row in read_corpus_rows(small_dir)
    )


def test_length_histogram_gives_exact_truncated_totals_and_quantiles(
    spark, as_if_large, tokenizer, expected_ids
):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng, rng.randint(1, 12)) for _ in range(90)),
        make_random_text(rng, 50_000),
    ]
    rows = [*assign_doc_ids(texts), (None, "no id"), (5, "word")]
    lengths = sorted(len(expected_ids(text)) for _, text in rows)
    histogram = token_counts.length_histogram(documents(spark, rows), tokenizer)

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(n):
        tail_lengths = [length for length in lengths if length >= n]
        n_at_most = sum(length <= n for length in lengths)
        return (
            n,
            lengths.count(n),
            len(tail_lengths),
            sum(tail_lengths),
            n_at_most / 100,
            count_retained(n),
            100,
            sum(lengths),
        )

    assert sorted(map(tuple, histogram.collect())) == [
        build_expected_row(n) for n in sorted(set(lengths))
    ]
    limits = [*range(45), 2048, 10**9]
    assert sorted(
        map(tuple, token_counts.truncated_totals(histogram, limits).collect())
    ) == [
        (
            limit,
            sum(length > limit for length in lengths),
            count_retained(limit),
            sum(lengths) - count_retained(limit),
        )
        for limit in limits
    ]
    percentiles = [0, 7, 14, 50, 99.5, 100]
    assert dict(
        token_counts.length_quantiles(
            histogram, [pct / 100 for pct in percentiles]
        ).collect()
    ) == {pct / 100: lengths[max(math.ceil(pct) - 1, 0)] for pct in percentiles}


def test_empty_corpus_produces_empty_histogram(spark, tokenizer):
    histogram = token_counts.length_histogram(documents(spark, []), tokenizer)
    assert (
        histogram.collect()
        == token_counts.truncated_totals(histogram, [8]).collect()
        == []
    )
