"""Tests for PII detection against reference regexes. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from bomlens.llm import personal_data, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    read_corpus_rows,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts) -> list[list]:
    spans_by_doc = dict(
        personal_data.find_personal_data(
            documents(spark, assign_doc_ids(texts))
        ).collect()
    )
    return [spans_by_doc[doc_id] for doc_id in range(len(texts))]


def test_base_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(1)
    fragments = "a@b.co x_ @ . . - + ( ) 0 7 25 255 256 0007 1.2.3 +49 4111111111111111 4111 1111 😀 é order".split()
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=rng.randint(1, 40)))
        for _ in range(2500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0 4111 1111 1111 1111",
        "1" * 40 + ".1.1.1",
    ]
    actual = [
        [tuple(span[:3]) for span in spans if span.kind in REFERENCE_PII_RULES]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [reference_pii_spans(text) for text in texts]
    assert {
        kind for spans in actual for kind, *_ in spans
    } == REFERENCE_PII_RULES.keys()


def test_checksums_and_context_determine_matches_and_scores(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 80)
        ],
        "IBAN: DE89370400440532013000": [("iban", "DE89370400440532013000", 100)],
        "IBAN: DE88370400440532013000": [],
        "Amex 3782 822463 10005": [("short_card", "3782 822463 10005", 65)],
        "Amex 3782 822463 10006": [],
        "item 3782 822463 10005": [],
        "discard 3782 822463 10005": [],
        "card order 3782 822463 10005": [],
        "078-05-1120 is my SSN": [("ssn", "078-05-1120", 65)],
        "SSN 000-05-1120": [],
        "call (202) 555-0143": [("local_phone", "(202) 555-0143", 65)],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 100)],
        'token = "0123456789abcdef0123"': [("credential", "0123456789abcdef0123", 55)],
        'name = "0123456789abcdef0123"': [],
        "version 10.2.3.4": [("ip", "10.2.3.4", 50)],
        "host 10.2.3.4": [("ip", "10.2.3.4", 100)],
    }
    actual = zip(cases, collect_pii_spans(spark, list(cases)))
    assert {
        text: [(s.kind, text[s.start : s.end], s.score) for s in spans]
        for text, spans in actual
    } == cases


def test_context_window_extends_across_adjacent_matches(spark):
    # The numbers and the secret are synthetic test data.
    ssn_a = "078-05-1120"
    ssn_b = "219-09-9999"
    secret = "0123456789abcdef" * 2 + "01234567"
    cases = {
        f"SSN {ssn_a}, {ssn_b}": [ssn_a, ssn_b],
        f"{ssn_a}, {ssn_b} (SSN)": [ssn_a, ssn_b],
        f"SSN 000-05-1120, {ssn_b}": [ssn_b],
        f'"github_access_token": "{secret}"': [secret],
        f"SSN {ssn_a}{'😀' * 17}{ssn_b}": [ssn_a, ssn_b],
        f"SSN {ssn_a}{'😀' * 18}{ssn_b}": [ssn_a],
        f"{ssn_a}{' ' * 17}{ssn_b} SSN": [ssn_a, ssn_b],
        f"{ssn_a}{' ' * 18}{ssn_b} SSN": [ssn_b],
        f"{ssn_a} " * 50 + "SSN" + f" {ssn_b}" * 50: [ssn_a] * 3 + [ssn_b] * 3,
    }
    actual = zip(cases, collect_pii_spans(spark, list(cases)))
    assert {
        text: [text[span.start : span.end] for span in spans] for text, spans in actual
    } == cases


def test_handles_long_character_runs_and_many_matches(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "+1" + " " * 300_000]
    *run_spans, long_email_spans, repeated_email_spans = collect_pii_spans(
        spark, [*runs, "a@b" + ".c" * 100_000, "é a@b.co " * 20_000]
    )
    assert run_spans == [[]] * len(runs)
    assert [span[:3] for span in long_email_spans] == [("email", 0, 200_003)]
    assert [(span.start, span.end) for span in repeated_email_spans] == [
        (9 * n + 2, 9 * n + 8) for n in range(20_000)
    ]


def test_redaction_preserves_rows_and_other_columns(spark):
    cases = [
        (1, "😀 to a@b.co, or 10.0.0.1.", "😀 to <EMAIL>, or <IP>."),
        (1, "😀 to a@b.co, or 10.0.0.1.", "😀 to <EMAIL>, or <IP>."),
        (None, "1.2.3.4@5.6.7.8.org +1 202 555 0143", "<EMAIL> <PHONE>"),
        *((doc_id, text, text) for doc_id, text in assign_doc_ids(EDGE_CASE_TEXTS, 10)),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    redacted_df = personal_data.redact(docs)
    assert redacted_df.columns == docs.columns
    actual = [(row.doc_id, row.text, row.spans) for row in redacted_df.collect()]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, text, "own") for doc_id, _, text in cases), key=str
    )
    assert personal_data.find_personal_data(documents(spark, [])).collect() == []


def test_spans_query_matches_reference(spark, small_dir):
    def build_expected_row(doc_id, text, *_):
        spans = reference_pii_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )

    actual = sorted(map(tuple, queries.personal_data_spans(spark, small_dir).collect()))
    expected = sorted(build_expected_row(*row) for row in read_corpus_rows(small_dir))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        actual_row[-1].startswith(expected_row[-1])
        for actual_row, expected_row in zip(actual, expected)
    )
