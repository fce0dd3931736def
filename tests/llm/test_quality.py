"""Test quality metrics against a Python reference, and the cutoffs' risk guarantee on unseen documents."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, takewhile

from pyspark.sql import functions as F

from bomlens.llm import quality, queries
from bomlens.llm.risk_control import RiskGuarantee, choose_cutoffs, max_tolerated_errors
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    make_random_text,
    read_corpus_rows,
    words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def reference_quality_metrics(doc_id: int | None, text: str | None, *_) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_and_base_rules_on_unlabeled_edge_cases(spark):
    rng = random.Random(1)
    passage = make_random_text(rng, 9)
    texts = [
        "".join(
            rng.choices(["a ", "a ", "a ", "b\n", "# ", "\r\n"], k=rng.randint(1, 90))
        )
        for _ in range(200)
    ]
    texts += [f"{passage} {make_random_text(rng, n)} {passage}" for n in (41, 42)] + [
        "a " * 8,
        "a " * 9,
        make_random_text(rng, 19),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 20),
        f"{passage}\n{make_random_text(rng, 100_000)}\n{passage}",
    ]
    rows = [
        *assign_doc_ids(texts),
        (None, texts[-2]),
        (None, "short"),
        (0, texts[0]),
        (1, texts[-2]),
    ]
    docs = documents(spark, rows)
    report = quality.evaluate_quality(docs, labels(spark, []))
    assert Counter(
        map(tuple, report.verdicts.select(*BASE_COLUMNS, "kept").collect())
    ) == Counter(
        (*metrics, not metrics[-1])
        for metrics in (reference_quality_metrics(*row) for row in rows)
    )
    assert report.kept_documents.columns == docs.columns
    accepted_rows = Counter(
        (row.doc_id, row.text) for row in report.kept_documents.collect()
    )
    assert accepted_rows == Counter(
        row for row in rows if not reference_quality_metrics(*row)[-1]
    )


def test_max_tolerated_errors_matches_exact_binomial_bound(spark):
    def compute_exact_bound(trials: int) -> int:
        rate = Fraction(1, 80)
        terms = (
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(trials + 1)
        )
        return (
            len(
                list(
                    takewhile(lambda tail: tail <= Fraction(1, 320), accumulate(terms))
                )
            )
            - 1
        )

    sizes = [0, 1, 458, 459, 700, 1000, 5000]
    trials_df = spark.createDataFrame(
        [(size,) for size in [*sizes, 10**6]], "trials long"
    )
    actual = dict(
        trials_df.select(
            "trials", max_tolerated_errors(F.col("trials"), 1 / 80, F.lit(1 / 320))
        ).collect()
    )
    assert 12_190 < actual.pop(10**6) < 12_205
    assert actual == {size: compute_exact_bound(size) for size in sizes}
    assert (actual[458], actual[459]) == (-1, 0)


def test_risk_guarantee_holds_when_classes_overlap(spark):
    """Good values are uniform, so cutoff c has a true false rejection rate of 1 - c. Bad values push c to its lower bound."""
    holdout = spark.range(120_000).select(
        (F.col("id") % 30).alias("stratum"),
        (F.col("id") < 60_000).alias("good"),
        F.rand(7).alias("draw"),
    )
    value = F.when(F.col("good"), F.col("draw")).otherwise(0.7 + 0.3 * F.col("draw"))
    cutoffs = choose_cutoffs(
        holdout, {"only": value}, RiskGuarantee(0.1, 0.99)
    ).collect()
    assert len(cutoffs) == 30
    assert all(
        0.05 < 1 - row.cutoff <= 0.1 and row.good_rejected <= row.tolerated
        for row in cutoffs
    )


def test_cutoffs_are_calibrated_per_stratum_and_skip_small_strata(spark, as_if_large):
    rng = random.Random(2)

    def make_text(kind: str) -> str:
        plain = make_random_text(rng, 25)
        return {
            "plain": plain,
            "shouted": plain.upper(),
            "menu": plain.replace(" ", " | "),
        }[kind]

    good_kinds = {"en": {"plain"}, None: {"plain", "shouted"}, "rare": {"plain"}}
    kinds = ["plain"] * 8 + ["shouted", "menu"]
    cases = [
        (lang, kind)
        for lang, copies in (("en", 80), (None, 80), ("rare", 3))
        for kind in kinds * copies
    ]
    label_rows = [
        (doc_id, int(kind in good_kinds[lang]))
        for doc_id, (lang, kind) in enumerate(cases)
    ]
    unlabeled_cases = [
        (lang, kind) for lang in good_kinds for kind in ("plain", "shouted", "menu")
    ]
    rows = [
        (doc_id, make_text(kind), lang)
        for doc_id, (lang, kind) in enumerate(cases + unlabeled_cases)
    ]
    report = quality.evaluate_quality(
        documents(spark, rows),
        labels(spark, [*label_rows, (0, 0), (1, None), (None, 1)]),
    )
    accepted_ids = {row.doc_id for row in report.kept_documents.collect()}
    assert [
        case
        for doc_id, case in enumerate(unlabeled_cases, len(cases))
        if doc_id not in accepted_ids
    ] == [
        ("en", "shouted"),
        ("en", "menu"),
        (None, "menu"),
    ]
    assert {row.stratum for row in report.cutoffs.collect()} == {"en", None}


def test_empty_corpus_returns_empty_report(spark):
    report = quality.evaluate_quality(documents(spark, []), labels(spark, [(1, 1)]))
    assert (
        report.verdicts.collect()
        == report.cutoffs.collect()
        == report.kept_documents.collect()
        == []
    )


def test_verdicts_query(spark, small_dir):
    actual = queries.quality_verdicts(spark, small_dir).collect()
    assert sorted(row[:7] for row in actual) == sorted(
        reference_quality_metrics(*row) for row in read_corpus_rows(small_dir)
    )
    assert not any(row.kept and row.base_failed for row in actual)
