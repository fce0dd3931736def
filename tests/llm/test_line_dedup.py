"""Tests for line deduplication: agreement with an all-pairs reference and recall on edited lines."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bomlens.llm import keyed_lines, short_lines, stretches
from bomlens.llm.edit_bounds import DistanceBound, QGramBound, SegmentBound
from bomlens.llm.edit_distance import edit_distance, within_edits
from bomlens.llm.line_dedup import (
    LineDedupSettings,
    drop_repeated_lines,
    report_repeated_lines,
)
from bomlens.llm.linking import TILE_BYTES_SETTING
from bomlens.llm.simhash import Features, majority_bits, normalise
from bomlens.llm.stretches import compute_substring_keys
from tests.llm.corpora import (
    documents,
    replace_random_words,
    find_connected_components,
    assign_doc_ids,
    make_random_text,
)
from tests.test_shuffles import measure_shuffle_bytes


def reference_edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, left_char in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def candidates(left_lines: list[str], right_lines: list[str]) -> np.ndarray:
    defaults = LineDedupSettings()
    left, right = (
        Features(normalise(pa.array(lines)), defaults.blocks)
        for lines in (left_lines, right_lines)
    )
    return (left.blocks() == right.blocks()).any(axis=1)


@settings(deadline=None)
@given(
    st.text("abé", max_size=90),
    st.text("abé", max_size=90),
    st.text("abcdef", max_size=40),
)
def test_edit_distance_and_within_edits_match_reference(one, other, affix):
    one, other = affix + one + affix, other + affix
    distance = reference_edit_distance(one, other)
    assert edit_distance(one, other) == distance
    assert within_edits(one, other, distance) and not within_edits(
        one, other, distance - 1
    )


@pytest.mark.parametrize("most", [1, 254, 255, 70_000])
def test_majority_bits_matches_reference_across_counter_widths(most):
    group_ids = np.repeat([0, 2, 3, 4], [most, 1, 2, most])
    hashes = np.random.default_rng(most).integers(0, 2**64, len(group_ids), np.uint64)
    hashes[group_ids == 4] = 2**64 - 1
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * (group_hashes >> bit & 1).sum() > len(group_hashes)
        )
        for group_hashes in (hashes[group_ids == group_id] for group_id in range(5))
    ]
    assert majority_bits(hashes, group_ids, 5).tolist() == expected


@pytest.mark.parametrize(
    "n_words, n_edits, recall",
    [(10, 1, 0.85), (20, 1, 0.99), (40, 2, 0.99), (100, 3, 0.97)],
)
def test_candidates_include_edited_lines_and_exclude_unrelated_lines(
    n_words, n_edits, recall
):
    rng = random.Random(n_words)
    lines = [make_random_text(rng, n_words) for _ in range(1000)]
    assert (
        candidates(
            lines, [replace_random_words(rng, line, n_edits) for line in lines]
        ).mean()
        >= recall
    )
    assert not candidates(lines, lines[1:] + lines[:1]).any()


@pytest.mark.parametrize(
    "first, last",
    [("一", "勿"), ("ぁ", "ん"), ("ก", "ฮ")],
    ids=["han", "hiragana", "thai"],
)
def test_candidates_include_edited_lines_in_scripts_without_spaces(first, last):
    rng = random.Random(1)
    letters = [chr(code) for code in range(ord(first), ord(last) + 1)]
    lines = ["".join(rng.choices(letters, k=40)) for _ in range(1000)]
    assert (
        candidates(
            lines, [line[:20] + rng.choice(letters) + line[22:] for line in lines]
        ).mean()
        >= 0.99
    )
    assert not candidates(lines, lines[1:] + lines[:1]).any()


def test_removes_japanese_boilerplate_differing_only_by_date(spark):
    boilerplate = (
        "このページの内容は予告なく変更されることがあります。最終更新日は{}です。"
    )
    first = f"own line\n{boilerplate.format('3月14日')}"
    second = f"{boilerplate.format('4月2日')}\n別の話題 😀 here"
    result_df = drop_repeated_lines(documents(spark, assign_doc_ids([first, second])))
    assert {row.doc_id: row.text for row in result_df.collect()} == {
        0: first,
        1: "別の話題 😀 here",
    }


def test_duplicate_groups_match_all_pairs_reference(spark, as_if_large, configure):
    configure({TILE_BYTES_SETTING: "30000"})
    rng = random.Random(1)
    boilerplate, mutated = make_random_text(rng, 14), make_random_text(rng, 14)
    lines = [
        replace_random_words(rng, boilerplate, rng.randint(1, 4)) for _ in range(60)
    ] + [make_random_text(rng, 6) for _ in range(30)]
    lines += [mutated := replace_random_words(rng, mutated, 1) for _ in range(25)] + [
        boilerplate,
        boilerplate.upper() + "!",
    ] * 40
    rng.shuffle(lines)
    rows = assign_doc_ids(
        "\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)
    )

    first_index = {}
    for index, line in enumerate(lines):
        first_index.setdefault(" ".join(re.findall("[a-z]+", line.lower())), index)
    edges = [
        (first_index[left], first_index[right])
        for left, right in combinations(first_index, 2)
        if 5 * reference_edit_distance(left, right) <= max(len(left), len(right))
    ]
    roots = set(find_connected_components(first_index.values(), edges).values())
    retained_by_doc = [
        [lines[index] for index in range(5 * doc_id, 5 * doc_id + 5) if index in roots]
        for doc_id, _ in rows
    ]
    expected = [
        (doc_id, 5, 5 - len(retained), "\n".join(retained))
        for doc_id, retained in enumerate(retained_by_doc)
    ]
    assert (
        sorted(map(tuple, report_repeated_lines(documents(spark, rows)).collect()))
        == expected
    )
    assert 35 < len(roots) < len(first_index) - 40


def similar(one: str, other: str) -> bool:
    return 5 * edit_distance(one, other) <= max(len(one), len(other))


def make_threshold_variants(rng: random.Random, line: str) -> tuple[str, str]:
    """Replace words one at a time; return the last variant that meets the similarity threshold and the first below it."""
    last_similar = line
    while similar(line, variant := replace_random_words(rng, last_similar, 1)):
        last_similar = variant
    return last_similar, variant


def test_removes_edited_lines_only_within_similarity_threshold(spark):
    rng, texts, expected = random.Random(3), [], []
    for n_words in [12, 16, 20, 30, 40, 78, 100, 200] * 25:
        first = make_random_text(rng, n_words)
        second = make_random_text(rng, n_words)
        retained_text = f"{first}\n{second}\n{make_threshold_variants(rng, second)[1]}"
        texts.append(f"{retained_text}\n{make_threshold_variants(rng, first)[0]}")
        expected.append(retained_text)
    result_df = drop_repeated_lines(documents(spark, assign_doc_ids(texts))).select(
        "doc_id", "text"
    )
    assert sorted(map(tuple, result_df.collect())) == assign_doc_ids(expected)


@pytest.mark.parametrize(
    "letters", ["abcdefgh  ", "0123456789abcdef", "一二三四五六七八九十"]
)
def test_line_shares_substring_key_with_longest_similar_extension(letters):
    rng = random.Random(4)
    for length in range(50, 700):
        line = "".join(rng.choices(letters, k=length * 5 // 4))
        rows, keys = compute_substring_keys(
            normalise(pa.array([line, line[-length:]])), LineDedupSettings().ratio
        )
        full_line, suffix = (" ".join(text.split()) for text in (line, line[-length:]))
        assert set(keys[rows == 0]) & set(keys[rows == 1]) or not similar(
            full_line, suffix
        )


def add_typos(rng: random.Random, line: str, n_edits: int) -> str:
    """Return the line with random character insertions, deletions and substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(line))
        line = (
            line[:pos] + rng.choice(["", *"xyz"]) + line[pos + rng.randint(0, 1) :]
            or line
        )
    return " ".join(line.split())


def test_distance_bound_is_exact_for_ascii_letters():
    rng = random.Random(5)
    lines = [
        "".join(rng.choices("abcd", k=length))
        for length in [*range(1, 400), 1000, 1400] * 5
    ]
    variants = [
        add_typos(rng, line, rng.randint(len(line) // 5, len(line) // 3 + 1))
        for line in lines
    ]
    expected = list(map(similar, lines, variants))
    indices = np.arange(len(lines))
    bound = DistanceBound(
        normalise(pa.array(lines + variants)), LineDedupSettings().ratio
    )
    assert bound.possible(indices, indices + len(lines)).tolist() == expected
    assert 0.2 < np.mean(expected) < 0.8


@pytest.mark.parametrize(
    "similarity", [Fraction(7, 10), Fraction(4, 5), Fraction(19, 20)]
)
def test_segment_bound_holds_for_worst_case_substitutions_and_shifts(similarity):
    rng, letters, lines, variants = (
        random.Random(7),
        [chr(code) for code in range(0x4E00, 0x5E00)],
        [],
        [],
    )
    for length in [*range(1, 420), 1000, 3000, 70_000]:
        line, edits = "".join(rng.choices(letters, k=length)), int(
            length * (1 - similarity)
        )
        substituted = "".join(
            "x" if pos % 3 == 1 and pos < 3 * edits else letter
            for pos, letter in enumerate(line)
        )
        shifted = (
            line[edits // 2 :] + "x" * (edits // 2),
            ("x" * (edits // 2) + line)[:length],
        )
        variants += [
            substituted,
            line[edits:],
            line[: length - edits],
            *shifted,
            add_typos(rng, line, min(edits, 600)),
        ]
        lines += [line] * 6
    indices = np.arange(len(lines))
    bound = SegmentBound(normalise(pa.array(lines)), similarity)
    lower_bounds = bound.least_edits(indices, normalise(pa.array(variants)), indices)
    assert (lower_bounds <= [int(len(line) * (1 - similarity)) for line in lines]).all()


def test_segment_bound_prunes_unrelated_lines():
    rng = random.Random(8)
    lengths = np.array([100, 300, 1000, 2000] * 25)
    lines, unrelated = (
        normalise(pa.array([make_random_text(rng, n)[: n - 1] + "x" for n in lengths]))
        for _ in range(2)
    )
    indices = np.arange(len(lengths))
    assert (
        SegmentBound(lines, LineDedupSettings().ratio).least_edits(
            indices, unrelated, indices
        )
        > lengths // 5
    ).all()


def test_groups_match_all_pairs_reference_across_tiles_and_passes(
    spark, as_if_large, configure, monkeypatch
):
    configure({TILE_BYTES_SETTING: "1100"})
    for name, value in {
        "_LEAST_TURN_BYTES": 160_000,
        "_TASK_PAIRS": 9000,
        "_CROWD": 4,
        "_BATCH_SIZE": 2000,
    }.items():
        monkeypatch.setattr(keyed_lines, name, value)
    rng = random.Random(9)
    boilerplate, extended = make_random_text(rng, 30), make_random_text(rng, 20)
    lines = [
        replace_random_words(rng, boilerplate, rng.randint(1, 10)) for _ in range(120)
    ]
    lines += [extended := f"{extended} {make_random_text(rng, 3)}" for _ in range(20)]
    for n_words in range(20, 60):
        lines += [
            line := make_random_text(rng, n_words),
            make_threshold_variants(rng, line)[n_words % 2],
        ]
    rng.shuffle(lines)
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(lines), 2)
        if similar(left, right)
    ]
    roots = set(find_connected_components(range(len(lines)), edges).values())
    result_df = drop_repeated_lines(
        documents(spark, assign_doc_ids(lines)), keep_empty=False
    )
    assert {row.doc_id for row in result_df.collect()} == roots
    assert 60 < len(roots) < 120


def test_lines_are_not_reshuffled_per_shared_phrase(spark):
    rng = random.Random(10)
    phrases = [make_random_text(rng, 5) for _ in range(6000)]
    lines = [" ".join(rng.sample(phrases, rng.randint(10, 40))) for _ in range(2000)]
    docs = documents(spark, assign_doc_ids(lines))
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(drop_repeated_lines(docs).collect())
    )
    assert sorted(row.text for row in actual) == sorted(lines)
    assert 0 < shuffle_bytes / sum(map(len, lines)) < 15


def test_equal_length_lines_are_not_reshuffled_per_comparison_group(spark, monkeypatch):
    monkeypatch.setattr(short_lines, "_GROUP_LINES", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    rng = random.Random(11)
    lines = ["".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(3000)]
    texts = [
        "\n".join(lines),
        "\n".join(f"{line[:20]}xyz{line[23:]}" for line in lines),
    ]
    docs = documents(spark, assign_doc_ids(texts))
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(drop_repeated_lines(docs).collect())
    )
    assert {row.doc_id: row.text for row in actual} == {0: texts[0], 1: ""}
    assert 0 < shuffle_bytes / sum(map(len, texts)) < 27.5


@pytest.mark.parametrize("longest", [5, 29, 64, 125, 126, 3000])
@pytest.mark.parametrize("similarity", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_trigram_bound_keeps_similar_pairs_across_field_widths(longest, similarity):
    rng = random.Random(longest)
    line = "".join(rng.choices("abcdefghijklmnop", k=longest))
    edits = int(longest * (1 - similarity))
    substituted = "".join(
        "x" if pos % 3 == 1 and pos < 3 * edits else letter
        for pos, letter in enumerate(line)
    )
    lines = [
        "y" * longest,
        substituted,
        "z" * longest,
        substituted,
        line,
        "y" * longest,
        substituted,
        line,
        "z" * longest,
    ]
    candidate_pairs = set(
        zip(
            *QGramBound(normalise(pa.array(lines)), similarity)
            .pairs(slice(7, 9), slice(2, 7))
            .tolist()
        )
    )
    assert (
        {(7, 3), (7, 4), (7, 6), (8, 2)}
        <= candidate_pairs
        <= {(i, j) for i in (7, 8) for j in range(2, 7)}
    )
    assert (8, 5) not in candidate_pairs or similarity == Fraction(1, 2)


def test_short_line_groups_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(short_lines, "_GROUP_LINES", 150)
    monkeypatch.setattr(short_lines, "_STRIP_LINES", 16)
    rng = random.Random(6)
    # Synthetic menu entries and boilerplate.
    lines = [
        "log in",
        "log on",
        "page 1 of 9",
        "page 2 of 9",
        "as of 3 may 2021",
        "as of 4 may 2022",
        "home",
        "hose",
    ]
    lines += ["次のページ", "前のページ", "größe", "grüße", "a", "b"]
    for n_words in [*range(1, 11)] * 12:
        line = make_random_text(rng, n_words)[:52].strip()
        lines += [
            line,
            replace_random_words(rng, line, 1),
            *(add_typos(rng, line, len(line) // 4) for _ in range(3)),
        ]
    lines = [line for line in dict.fromkeys(lines) if line]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(lines), 2)
        if similar(left, right)
    ]
    roots = set(find_connected_components(range(len(lines)), edges).values())
    result_df = drop_repeated_lines(
        documents(spark, assign_doc_ids(lines)), keep_empty=False
    )
    assert {row.doc_id for row in result_df.collect()} == roots
    assert 150 < len(roots) < len(lines) - 150


def track_write_shuffle_bytes(
    spark, monkeypatch, module, writer_name: str
) -> list[int]:
    """Patch a module's table writer and return a list that records the shuffle bytes of each write."""
    shuffle_bytes = []
    original_write = getattr(module, writer_name)

    def write_and_measure(*args, **kwargs):
        results = []
        shuffle_bytes.append(
            measure_shuffle_bytes(
                spark, lambda: results.append(original_write(*args, **kwargs))
            )
        )
        return results[0]

    monkeypatch.setattr(module, writer_name, write_and_measure)
    return shuffle_bytes


def test_key_shuffle_is_compact_and_text_is_shuffled_in_batches(spark, monkeypatch):
    rng = random.Random(12)
    lines = [
        " ".join(rng.randbytes(3).hex() for _ in range(rng.randint(80, 160)))
        for _ in range(8000)
    ]
    key_shuffle_bytes = track_write_shuffle_bytes(
        spark, monkeypatch, stretches, "store"
    )
    text_shuffle_bytes = track_write_shuffle_bytes(
        spark, monkeypatch, keyed_lines, "store_at"
    )
    assert drop_repeated_lines(
        documents(spark, assign_doc_ids(lines)), keep_empty=False
    ).count() == len(lines)
    assert 0 < sum(key_shuffle_bytes) / sum(len(line.split()) for line in lines) < 9.5
    assert 0 < max(text_shuffle_bytes) / sum(map(len, lines)) < 0.7


@pytest.mark.parametrize(
    "letters", ["abcd", "".join(map(chr, range(0x4E00, 0x4E50)))], ids=["few", "many"]
)
def test_distance_bound_is_exact_unless_alphabet_is_reduced(letters):
    rng, lines, variants = random.Random(13), [], []
    for length in [*range(5, 330, 3), 640, 1536]:
        line = "".join(rng.choices(letters, k=length))
        edits = length // 5 + rng.randint(0, 2)
        variants += [
            line[edits:],
            line[:-edits],
            line[edits // 2 :] + "x" * (edits // 2),
        ]
        variants += [
            ("x" * (edits // 2) + line)[:length],
            "".join(rng.choices(letters, k=edits)) + line[edits:],
        ]
        lines += [line] * 5
    expected = np.array(list(map(similar, lines, variants)))
    indices = np.arange(len(lines))
    bound = DistanceBound(
        normalise(pa.array(lines + variants)), LineDedupSettings().ratio
    )
    is_exact = bound.is_exact(indices, indices + len(lines))
    assert is_exact.all() == (len(letters) < 64)
    for batches in ([indices], indices[:, None]):
        is_candidate = np.concatenate(
            [bound.possible(batch, batch + len(lines)) for batch in batches]
        )
        assert (
            is_candidate[expected].all() and (is_candidate == expected)[is_exact].all()
        )


@pytest.mark.parametrize("length", [127, 128, 129, 400, 700])
def test_within_edits_matches_reference_on_long_texts(length):
    rng = random.Random(length)
    line = "".join(rng.choices("abcd", k=length))
    variants = [
        line[40:] + "x" * 30,
        "x" * 30 + line[:-40],
        line[::-1],
        line[length // 3 :] + line[: length // 3],
    ]
    for variant in (
        add_typos(rng, variant, edits)
        for variant in [line, *variants]
        for edits in (0, length // 4)
    ):
        distance = reference_edit_distance(line, variant)
        assert within_edits(line, variant, distance) and not within_edits(
            line, variant, distance - 1
        )


def test_bigram_bound_has_no_false_negatives_and_few_false_positives():
    rng = random.Random(14)
    lines = [
        make_random_text(rng, 14)[:length].strip() for length in [*range(1, 65)] * 2
    ]
    lines += [add_typos(rng, line, len(line) // 5) for line in lines]
    lines += [re.sub("(..).(..)", r"\1x\2", line) for line in lines]
    lines, all_rows = sorted(lines, key=len), slice(0, len(lines))
    bound = QGramBound(normalise(pa.array(lines)), LineDedupSettings().ratio, width=2)
    candidate_pairs = {
        (i, j) for i, j in bound.pairs(all_rows, all_rows).T.tolist() if i > j
    }
    expected = {
        (j, i)
        for (i, left), (j, right) in combinations(enumerate(lines), 2)
        if similar(left, right)
    }
    assert expected <= candidate_pairs and len(candidate_pairs) < 3 * len(expected)


def test_line_dedup_handles_edge_cases(spark):
    rng = random.Random(2)
    long_line = make_random_text(rng, 100_000)
    cases = [
        (1, "Größe: 5\n\n---\ngröße 5\r\n---\n", "Größe: 5\n\n---\n---\n"),
        (2, None, None),
        (3, "", ""),
        (4, "GRÖßE  5!", ""),
        (5, f"{long_line}\n日本語", f"{long_line}\n日本語"),
        (6, f"own\n{replace_random_words(rng, long_line, 2)}\n日本語\n😀", "own\n😀"),
        (6, "same id", "same id"),
        (None, "own\nno id", "no id"),
    ]
    docs = documents(spark, [case[:2] for case in [*cases, cases[0]]])
    result_df = drop_repeated_lines(docs)
    assert result_df.columns == docs.columns
    actual = Counter((row.doc_id, row.text, row.row) for row in result_df.collect())
    assert actual == Counter((doc_id, text, "own") for doc_id, _, text in cases)


def test_empty_corpus_returns_no_rows(spark):
    assert report_repeated_lines(documents(spark, [])).collect() == []
