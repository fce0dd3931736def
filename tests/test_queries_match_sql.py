"""Tests that each query with a SQL equivalent matches it on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from bomlens.queries.registry import all_queries
from bomlens.queries.sql import load_statement, list_statement_names
from tests.brute_force import to_multiset, run_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since query planning dominates on tables this small."""

    def run_query(name: str, data_dir: str):
        result = all_queries()[name](spark, data_dir)
        return result.columns, result.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_statement_names())
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_sql(request, results, name, folder):
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(folder), load_statement(name)
    )
    columns, rows = results[name, folder].result()
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)
    assert (
        rows or folder != "odd_dir"
    ), "the odd tables should give every query something to find"
