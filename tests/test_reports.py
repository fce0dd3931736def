"""Tests for the reports on an example small enough to verify by hand."""

from __future__ import annotations

import pytest

from bomlens.operators.metrics import pair_metrics
from bomlens.plans.comparison import Comparison
from tests.brute_force import to_multiset
from tests.builders import make_critical_ids, make_clean_lines
from tests.worked_example import DELIVERY_ROWS, HISTORY_ROWS


def make_comparison(spark, rows) -> Comparison:
    return Comparison(
        make_clean_lines(spark, rows),
        make_critical_ids(spark, " km200 ", "KM200", "KM400G01", None),
        0.3,
    )


@pytest.fixture(scope="module")
def comparison(spark):
    return make_comparison(spark, (HISTORY_ROWS + DELIVERY_ROWS)[::-1])


def test_total_counts(comparison):
    assert to_multiset(comparison.total_count_report()) == to_multiset(
        [
            ("AB-7", "RUBBER", 1, "", "Safe", 1, 1, 0.2, 1.0, 1.2, "Rare"),
            ("KM100", "ALU", 1, "Light", "Safe", 1, 4, 0.2, 0.25, 0.45, "Rare"),
            ("KM100", "STEEL", 4, "Bracket", "Safe", 3, 4, 0.6, 0.75, 1.35, "Not Rare"),
            ("KM100G01", "STEEL", 1, "Lower", "Safe", 1, 1, 0.2, 1.0, 1.2, "Rare"),
            ("KM200", "ALU", 3, "Panel", "Critical", 3, 3, 0.6, 1.0, 1.6, "Not Rare"),
            ("KM400", "CU_ZN", 1, "Bush", "Safe", 1, 1, 0.2, 1.0, 1.2, "Rare"),
        ]
    )


def test_incoming_pairs_use_delivery_descriptions(comparison):
    report = comparison.incoming_report().select(
        "component", "description", "source_file", "is_new", "status"
    )
    assert to_multiset(report) == to_multiset(
        [
            ("KM100", "Bracket new", "N1.xlsx", False, "Not Rare"),
            ("KM200", "Panel", "N2.xlsx", False, "Not Rare"),
            ("KM400", "Bush", "N1.xlsx", True, "New"),
        ]
    )


def test_reports_built_together_match_standalone_reports(comparison):
    tables = comparison.tables()
    assert to_multiset(tables.pop("metrics_report")) == to_multiset(
        pair_metrics(comparison.lines)
    )
    for name, table in tables.items():
        assert to_multiset(table) == to_multiset(getattr(comparison, name)())


def test_all_pairs_are_new_without_history(spark):
    assert to_multiset(
        make_comparison(spark, DELIVERY_ROWS).merged_report().select("status")
    ) == {("New",): 3}


def test_no_pairs_are_incoming_without_delivery(spark):
    assert to_multiset(
        make_comparison(spark, HISTORY_ROWS)
        .merged_report()
        .select("highlight", "is_new")
    ) == {(False, None): 5}


def test_metrics_are_unaffected_by_duplicates_and_partitioning(comparison, as_if_large):
    lines = comparison.lines
    assert to_multiset(pair_metrics(lines.union(lines).repartition(5))) == to_multiset(
        pair_metrics(lines)
    )
