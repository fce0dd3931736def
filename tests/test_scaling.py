"""Tests that inspect query plans and partitions to check that jobs scale to large and skewed data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bomlens.operators import implication
from bomlens.operators.classify import find_novel_lines
from bomlens.operators.clean import split_sides
from bomlens.operators.groups import GROUP_LIMIT_SETTING
from bomlens.operators.joins import join_in_pieces, keep_matching, lookup
from bomlens.operators.numbering import number_rows
from bomlens.operators.rules import PairRules, mine_pair_rules, mine_rare_pair_rules
from bomlens.operators.text_lists import list_distinct
from bomlens.queries import reports, rules, runs
from bomlens.queries.dataset import Dataset
from bomlens.schemas import TEXT, schema_of
from bomlens.settings import STATUS_RULE_THRESHOLDS
from bomlens.workspace import materialize
from tests.brute_force import assert_matches_sql, to_multiset
from tests.builders import make_df
from tests.faults import losing_shuffle_output


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(rows) -> str:
        capsys.readouterr()
        rows.explain()
        return capsys.readouterr().out

    return capture_plan


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, num_rows, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_uses_skew_join_against_unmaterialized_aggregate(
    spark, as_if_large, configure, plan_of, how
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = make_skewed_df(spark, 30_000).withColumn(
        "payload", F.md5(F.col("id").cast("string"))
    )
    joined = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
    assert len(joined.collect()) == 30_000
    assert "skew=true" in plan_of(joined)


def test_rows_are_numbered_across_many_partitions(spark, as_if_large, plan_of):
    numbered = number_rows(make_skewed_df(spark, 3000), ["key", F.desc("id")], "place")
    actual = sorted(numbered.collect(), key=lambda row: (row.key, -row.id))
    assert [row.place for row in actual] == list(range(1, 3001))
    assert len(numbered.inputFiles()) == 7
    assert "SinglePartition" not in plan_of(numbered)


@pytest.mark.parametrize(
    "query",
    [
        reports.pair_catalog,
        reports.line_ledger,
        rules.build_baskets,
        runs.write_history_snapshot,
    ],
)
def test_splitting_large_groups_preserves_results(
    spark, odd_dir, as_if_large, configure, query
):
    configure({GROUP_LIMIT_SETTING: "6"})
    assert_matches_sql(query(spark, odd_dir), odd_dir, query.__name__)


@pytest.mark.parametrize(
    "query", [reports.priority_report, reports.line_ledger, rules.pair_rules]
)
def test_row_numbers_and_ids_are_stable_after_executor_loss(
    spark, odd_dir, as_if_large, configure, query
):
    configure({"spark.sql.shuffle.partitions": "20"})
    with losing_shuffle_output(spark):
        assert_matches_sql(query(spark, odd_dir), odd_dir, query.__name__)


def test_large_basket_rules_are_counted_without_enumeration(spark):
    lines = spark.range(100_000).selectExpr(
        "'BOM.xlsx' AS source_file", "string(id) AS component", "'M' AS material"
    )
    assert (
        PairRules(lines, STATUS_RULE_THRESHOLDS).count().first()[0] == 100_000 * 99_999
    )


def make_overlapping_baskets(spark, num_baskets: int, basket_size: int, step: int):
    items = F.explode(
        F.expr(f"sequence(id * {step}, id * {step} + {basket_size - 1})")
    ).alias("item")
    basket_items = spark.range(num_baskets).select("id", items)
    return basket_items.selectExpr(
        "string(id) AS source_file", "string(item) AS component", "'M' AS material"
    )


def rows_per_task(rows) -> list[int]:
    return [
        count for _, count in rows.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_rule_generation_for_large_baskets_is_balanced_across_tasks(
    spark, configure, broadcast_limit
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.shuffle.partitions": "16",
        }
    )
    row_counts = rows_per_task(
        mine_pair_rules(
            make_overlapping_baskets(spark, 2, 1500, 750), STATUS_RULE_THRESHOLDS
        )
    )
    assert (
        sum(row_counts) == 1500 * 1499 + 750 * 749
        and max(row_counts) < sum(row_counts) / 4
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_joins_on_overlapping_baskets_are_balanced_across_tasks(
    spark, configure, monkeypatch, broadcast_limit
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.shuffle.partitions": "16",
        }
    )
    join_results = []

    def record_join(*args, **kwargs):
        join_results.append(join_in_pieces(*args, **kwargs))
        return join_results[-1]

    monkeypatch.setattr(implication, "join_in_pieces", record_join)
    mine_rare_pair_rules(make_overlapping_baskets(spark, 40, 300, 30), threshold=0.5)
    assert [
        max(row_counts) < sum(row_counts) / 4
        for row_counts in map(rows_per_task, join_results)
    ] == [True, True]


def test_list_concatenated_from_ranges_is_in_code_point_order(spark, as_if_large):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("B19a ,Ａ\U0001f600", k=rng.randrange(5)))
        for _ in range(2000)
    ]
    df = make_df(
        spark,
        [("hot", text) for text in texts] + [("cold", "")],
        schema_of(key=TEXT, text=TEXT),
    )
    actual = list_distinct(
        df, make_df(spark, [("hot",)], schema_of(key=TEXT)), ["text"], "|"
    )
    assert to_multiset(actual) == to_multiset(
        [("hot", len(set(texts)), "|".join(sorted(set(texts)))), ("cold", 1, "")]
    )


def test_incoming_report_pushes_down_filter_and_avoids_slow_operators(
    spark, odd_dir, plan_of
):
    plan = plan_of(reports.incoming_report(spark, odd_dir))
    assert "EqualTo(source_type,To_be_Added)" in plan
    for slow_operator in (
        "Python",
        "MapInArrow",
        "Cartesian",
        "NestedLoop",
        "Window",
        "SinglePartition",
    ):
        assert slow_operator not in plan


def test_joins_do_not_repeat_key_normalization(spark, odd_dir, as_if_large, plan_of):
    lines = Dataset(spark, odd_dir).lines()
    components = materialize(lines.select("component").distinct(), "test-components")
    assert plan_of(keep_matching(lines, components)).count("regexp_extract") == 1
    history, delivery = split_sides(lines)
    assert plan_of(find_novel_lines(delivery, history)).count("regexp_extract") == 2
