"""Test that approximate results stay within their stated error bounds."""

from __future__ import annotations

import random

import pytest

from bomlens.operators.baskets import sample_baskets
from bomlens.operators.classify import distinct_pairs
from bomlens.operators.rules import mine_sampled_pair_rules
from bomlens.operators.sketches import build_pair_bloom_filter, filter_definitely_new
from bomlens.queries import estimates, rules
from bomlens.queries.dataset import Dataset
from bomlens.workspace import materialize
from tests.brute_force import to_multiset, select, count_itemsets
from tests.builders import make_basket_rows, make_clean_lines


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_estimated_file_counts(spark, data_dir):
    counts_sql = "SELECT component, material, file_occurrence, component_total, (SELECT n FROM all_files) FROM pairs"
    exact = {row[:2]: row[2:] for row in select(data_dir, counts_sql)}
    actual = estimates.approx_pair_metrics(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for row in actual:
        assert row[2:5] == pytest.approx(exact[row[:2]], rel=0.05)
        assert row.est_support == min(1, row.est_files / row.est_total_files)
        assert row.est_confidence == min(1, row.est_files / row.est_component_files)


def test_estimated_key_growth(spark, data_dir):
    lines = select(
        data_dir, "SELECT batch_seq, component, material, source_file FROM lines"
    )
    columns = {
        "component": slice(1, 2),
        "material": slice(2, 3),
        "pair": slice(1, 3),
        "source_file": slice(3, 4),
    }
    actual = estimates.approx_key_growth(spark, data_dir).collect()
    assert (
        len(actual)
        == len({row[:2] for row in actual})
        == 4 * len({line[0] for line in lines})
    )
    for batch, dimension, batch_distinct, cumulative_distinct in actual:
        values = [(line[0], line[columns[dimension]]) for line in lines]
        assert batch_distinct == pytest.approx(
            len({value for seq, value in values if seq == batch}), rel=0.05
        )
        assert cumulative_distinct == pytest.approx(
            len({value for seq, value in values if seq <= batch}), rel=0.05
        )


def test_estimated_pruning_thresholds(spark, data_dir):
    counts = dict(
        select(
            data_dir, "SELECT dimension, list(line_count) FROM frequencies GROUP BY ALL"
        )
    )
    actual = estimates.approx_pruning_cuts(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (name, p) for name in sorted(counts) for p in (50, 75, 90, 95, 99)
    ]
    for dimension, percentile, num_values, threshold in actual:
        assert num_values == len(counts[dimension])
        assert threshold in counts[dimension]
        assert (
            100 * sum(count <= threshold for count in counts[dimension]) / num_values
            >= percentile - 0.5
        )
        assert (
            100 * sum(count < threshold for count in counts[dimension]) / num_values
            <= percentile + 0.5
        )


def test_new_pair_screen_reports_only_new_pairs_with_high_recall(spark, data_dir):
    exact = to_multiset(
        select(
            data_dir,
            "SELECT component, material, file_occurrence FROM pairs WHERE is_new",
        )
    )
    actual = to_multiset(estimates.approx_new_pair_screen(spark, data_dir))
    assert not actual - exact
    assert len(exact - actual) <= 0.01 * len(exact)


def test_bloom_filter_is_smaller_than_pair_list_and_has_no_false_negatives(
    spark, medium_dir, tmp_path
):
    lines = Dataset(spark, medium_dir).lines()
    sizes = {}
    for name, df in {
        "filter": build_pair_bloom_filter(lines),
        "list": distinct_pairs(lines),
    }.items():
        df.coalesce(1).write.parquet(str(tmp_path / name))
        sizes[name] = sum(
            file.stat().st_size for file in (tmp_path / name).glob("*.parquet")
        )
    assert sizes["filter"] < sizes["list"] / 2
    assert filter_definitely_new(
        lines, spark.read.parquet(str(tmp_path / "filter"))
    ).isEmpty()


def test_sampled_rules_are_exact_for_small_history(spark, data_dir):
    keys = "if_component, if_material, then_component, then_material"
    exact = select(
        data_dir,
        f"SELECT {keys}, support, confidence, (SELECT n FROM all_baskets) FROM history_rules",
    )
    assert to_multiset(rules.sampled_pair_rules(spark, data_dir)) == to_multiset(exact)


def test_sampled_rules_are_within_tolerance_and_deterministic(spark):
    rng = random.Random(3)
    baskets = rng.choices(["AB", "A", "ABC", "CD", "E"], [3, 1, 2, 2, 2], k=20_000)
    counts = count_itemsets(baskets, 2)
    lines = materialize(
        make_clean_lines(spark, make_basket_rows(baskets)), "test-lines"
    )
    actual = mine_sampled_pair_rules(lines, support_error=0.04).collect()
    assert {("A", "B"), ("B", "A"), ("D", "C")} <= {
        (row.if_component, row.then_component) for row in actual
    }
    for row in actual:
        joint_count = counts[tuple(sorted([row.if_component, row.then_component]))]
        assert row.sample_baskets == pytest.approx(5250, rel=0.05)
        assert row.est_support == pytest.approx(joint_count / len(baskets), abs=0.04)
        assert row.est_confidence == pytest.approx(
            joint_count / counts[row.if_component,], abs=0.05
        )
    assert to_multiset(
        mine_sampled_pair_rules(lines.repartition(3), support_error=0.04)
    ) == to_multiset(actual)


def test_sampling_preserves_complete_baskets(spark):
    sample = sample_baskets(
        make_clean_lines(spark, make_basket_rows(["ABC"] * 100)), 0.5
    )
    assert set(to_multiset(sample.select("source_file")).values()) == {3}
