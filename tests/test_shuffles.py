"""Tests for shuffle size per input line and the correctness of salted partitioning."""

from __future__ import annotations

import os
import random
import re
import threading
from collections.abc import Callable
from contextlib import suppress
from functools import partial
from glob import glob
from itertools import groupby
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from bomlens.operators import groups, implication, metrics
from bomlens.operators.classify import get_first_line_per_pair
from bomlens.operators.implication import distinct_members
from bomlens.operators.increments import USES_SCHEMA, compute_file_count_deltas
from bomlens.operators.metrics import count_files_by_side
from bomlens.operators.uses import (
    get_first_use_candidates,
    pair_uses,
    with_descriptions,
)
from bomlens.plans import catalog
from bomlens.plans.comparison import Comparison
from bomlens.queries.dataset import Dataset
from bomlens.queries.registry import all_queries
from bomlens.schemas import LOAD_ORDER, OUTCOMES_SCHEMA, PAIR_KEYS
from bomlens.workspace import materialize
from tests.brute_force import to_multiset
from tests.builders import DELIVERY, HISTORY, make_bom_rows, make_df, write_dataset

FILES, FILE_LINES = 1000, 40


@pytest.fixture(scope="module")
def standard_dir(tmp_path_factory) -> str:
    """Write synthetic BOMs sampled from a small shared set of standard parts."""
    rng, lines, outcomes = random.Random(1), [], []
    for file_seq in range(FILES):
        batch, parts = file_seq * 5 // FILES, rng.choices(range(400), k=FILE_LINES)
        rows = [
            (f"KM{part}", f"STEEL {part % 7}", f"PART {rng.randrange(500)}")
            for part in parts
        ]
        lines += make_bom_rows(
            file_seq,
            f"BOM_{file_seq}.xlsx",
            rows,
            batch,
            DELIVERY if batch == 4 else HISTORY,
        )
        outcome = {"file_seq": file_seq, "unavailable_parts": [f"km{parts[0]}"]}
        outcomes.append([outcome.get(name) for name in OUTCOMES_SCHEMA.names])
    return write_dataset(
        tmp_path_factory.mktemp("standard"), bom_lines=lines, bom_outcomes=outcomes
    )


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by `action`. Files are polled because Spark may delete them at any time."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    file_sizes, done = {}, threading.Event()

    def record_file_sizes() -> None:
        for path in (
            path
            for local_dir in local_dirs
            for path in glob(f"{local_dir}/*/shuffle_*.data")
            if path not in file_sizes
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = os.path.getsize(path)

    def poll() -> None:
        while not done.wait(0.1):
            record_file_sizes()

    record_file_sizes()
    initial_bytes = sum(file_sizes.values())
    poller = threading.Thread(target=poll)
    poller.start()
    try:
        action()
    finally:
        done.set()
        poller.join()
    record_file_sizes()
    return sum(file_sizes.values()) - initial_bytes


BYTES_PER_LINE = {
    "closest_known_bom": 60,
    "pair_catalog": 60,
    "command_line_run": 55,
    "prune_for_mining": 50,
    "warning_backtest": 50,
    "merged_report": 55,
    "new_pairs_report": 55,
    "historical_report": 55,
    "total_count_report": 55,
    "where_used": 16,
    "status_rules_report": 50,
    "incoming_report": 55,
    "status_rules_all_files": 50,
    "run_summary": 50,
    "item_kits": 65,
    "bom_risk_score": 44,
}


def test_salting_bounds_partition_size_despite_hot_key(spark, configure, monkeypatch):
    monkeypatch.setattr(groups, "_TASK_ROWS", 2000)
    configure({groups.GROUP_LIMIT_SETTING: "500"})
    for num_rows in (10_000, 60_000):
        skewed_df = spark.range(num_rows).withColumn(
            "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
        )
        partition_sizes = (
            groups.repartition_with_salt(skewed_df, ["key"], ["id"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        assert (
            sum(count for _, count in partition_sizes) == num_rows
            and max(count for _, count in partition_sizes) < 4000
        )


def test_salted_uses_preserve_counts_and_first_lines(
    spark, odd_dir, as_if_large, configure
):
    configure({groups.GROUP_LIMIT_SETTING: "2"})
    lines = Dataset(spark, odd_dir).lines()
    uses, occurrences_by_key = pair_uses(lines), {}
    for line in lines.collect():
        for key in [
            (line.component, line.material),
            (line.component, None),
            (None, None),
        ]:
            occurrences_by_key.setdefault(key, []).append(
                (line.source_file, line.source_type == DELIVERY)
            )
    expected = [
        (
            *key,
            len(dict(occurrences)),
            len(occurrences),
            *(
                sum(is_delivery == flag for _, is_delivery in set(occurrences))
                for flag in (False, True)
            ),
        )
        for key, occurrences in occurrences_by_key.items()
    ]
    assert (
        to_multiset(count_files_by_side(uses).table)
        == to_multiset(count_files_by_side(lines).table)
        == to_multiset(expected)
    )
    first_lines = [
        get_first_line_per_pair(df.select(*PAIR_KEYS, *LOAD_ORDER))
        for df in (get_first_use_candidates(uses), lines)
    ]
    assert to_multiset(first_lines[0]) == to_multiset(first_lines[1])


def test_deltas_include_every_batch_key_even_if_file_was_already_counted(spark):
    existing_uses = make_df(spark, [(0, "a.xlsx", "KM1", "STEEL")], USES_SCHEMA)
    new_uses = make_df(
        spark,
        [(1, "a.xlsx", "KM1", "STEEL"), *[(2, "a.xlsx", "KM1", "ZINC")] * 2],
        USES_SCHEMA,
    )
    unchanged = [
        (batch, component, None, 0) for batch in (1, 2) for component in ("KM1", None)
    ]
    expected = [(1, "KM1", "STEEL", 0), (2, "KM1", "ZINC", 1), *unchanged]
    assert to_multiset(
        compute_file_count_deltas(new_uses, existing_uses)
    ) == to_multiset(expected)


def test_where_used_is_sorted_with_one_shuffle_and_no_map_side_aggregation(
    spark, standard_dir, capsys
):
    uses = catalog.where_used(Dataset(spark, standard_dir).lines())
    uses.explain()
    _, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in before_shuffle
    keys = [row[:3] for row in uses.collect()]
    assert keys == sorted(set(keys))


def test_combined_reports_stay_within_shuffle_budget(spark, standard_dir):
    dataset = Dataset(spark, standard_dir)
    assert (
        0
        < measure_shuffle_bytes(
            spark, Comparison(dataset.lines(), dataset.critical()).tables
        )
        / (FILES * FILE_LINES)
        < 55
    )


def test_distinct_members_are_clustered_by_item(spark, standard_dir):
    basket_items = distinct_members(Dataset(spark, standard_dir).lines()).collect()
    group_keys = [
        pair
        for pair, _ in groupby(basket_items, lambda row: (row.component, row.material))
    ]
    assert len(basket_items) == len(set(basket_items)) and len(group_keys) == len(
        set(group_keys)
    )


def test_file_count_partitions_scale_with_input_size(
    spark, standard_dir, monkeypatch, capsys
):
    monkeypatch.setattr(groups, "_TASK_ROWS", 1500)
    monkeypatch.setattr(metrics, "materialize", lambda df, purpose: df)
    count_files_by_side(
        Dataset(spark, standard_dir).lines(), metrics.SUPPORT_LEVELS
    ).table.explain()
    assert re.search(
        r"Exchange hashpartitioning\(piece#\w+, 27\)", capsys.readouterr().out
    )


def test_total_counts_in_combined_reports_need_no_extra_shuffle(spark, odd_dir, capsys):
    dataset = Dataset(spark, odd_dir)
    comparison = Comparison(dataset.lines(), dataset.critical())
    totals = comparison.tables()["total_count_report"]
    totals.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert to_multiset(totals) == to_multiset(comparison.total_count_report())


WITH_FIRST_LINES = [
    "merged_report",
    "new_pairs_report",
    "historical_report",
    "total_count_report",
    "incoming_report",
]


@pytest.mark.parametrize("name", WITH_FIRST_LINES)
def test_first_line_selection_needs_no_extra_shuffle(spark, odd_dir, name, capsys):
    all_queries()[name](spark, odd_dir).explain()
    (min_by_plan,) = re.findall(
        r"functions=\[min_by.*?partial_min_by", capsys.readouterr().out, re.DOTALL
    )
    assert "Exchange" not in min_by_plan


def test_pair_uses_merges_lines_without_hash_aggregate_or_extra_sort(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        "bomlens.operators.uses.materialize", lambda df, purpose, **options: df
    )
    pair_uses(Dataset(spark, odd_dir).lines()).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and plan.count("Sort [") == 2


def test_only_long_descriptions_are_looked_up_in_source_lines(spark, tmp_path):
    short_texts = ["", "x" * 32, "é" * 16]
    long_texts = ["x" * 33, "é" * 17, "x" * 30_000]
    rows = [
        (f"KM{i}", "STEEL", text) for i, text in enumerate(short_texts + long_texts)
    ]
    duplicates = [
        (component, material, "A LATER LINE") for component, material, _ in rows
    ]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path,
            bom_lines=make_bom_rows(1, "a.xlsx", rows + duplicates, 0, HISTORY),
        ),
    )
    assert to_multiset(
        Comparison(dataset.lines(), dataset.critical())
        .historical_report()
        .select(*PAIR_KEYS, "description")
    ) == to_multiset(rows)
    without_lines = with_descriptions(
        get_first_use_candidates(pair_uses(dataset.lines())), dataset.lines().limit(0)
    )
    assert to_multiset(without_lines.select(*PAIR_KEYS, "description")) == to_multiset(
        rows[: len(short_texts)]
    )


def test_pair_uses_is_smaller_on_disk_than_default_materialization(spark, standard_dir):
    uses = pair_uses(Dataset(spark, standard_dir).lines())
    tables = uses, materialize(uses, "plain")
    uses_bytes, default_bytes = (
        sum(os.path.getsize(urlparse(uri).path) for uri in table.inputFiles())
        for table in tables
    )
    assert uses_bytes < 0.95 * default_bytes


WITH_NARROW_LINES = [
    "status_rules_report",
    "incoming_report",
    "status_rules_all_files",
    "run_summary",
]


@pytest.mark.parametrize("name", WITH_NARROW_LINES)
def test_unused_descriptions_are_not_shuffled(spark, standard_dir, name):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: all_queries()[name](spark, standard_dir).collect()
    )
    assert 0 < shuffle_bytes / (FILES * FILE_LINES) < 30


@pytest.mark.parametrize("sides", [[], [DELIVERY]])
def test_lines_excluded_from_first_use_candidates_are_still_counted(
    spark, odd_dir, sides
):
    lines = Dataset(spark, odd_dir).lines()
    is_candidate = F.col("source_type").isin(sides)
    narrow_uses = pair_uses(lines, is_candidate)
    full_uses = pair_uses(lines)
    assert to_multiset(count_files_by_side(narrow_uses).table) == to_multiset(
        count_files_by_side(full_uses).table
    )
    assert to_multiset(get_first_use_candidates(narrow_uses)) == to_multiset(
        get_first_use_candidates(full_uses).filter(is_candidate)
    )


def test_hot_key_deltas_sum_across_salted_partitions_without_second_shuffle(
    spark, configure, monkeypatch, capsys
):
    monkeypatch.setattr(groups, "_TASK_ROWS", 20)
    configure({groups.GROUP_LIMIT_SETTING: "8"})
    rows = [(1, f"{i}.xlsx", "KM1", "STEEL") for i in range(50)]
    deltas = compute_file_count_deltas(
        make_df(spark, rows * 2, USES_SCHEMA), make_df(spark, rows[:7], USES_SCHEMA)
    )
    deltas.explain()
    assert not re.search(
        r"Exchange hashpartitioning\(.*component", capsys.readouterr().out
    )
    expected = [(1, "KM1", "STEEL", 43), (1, "KM1", None, 43), (1, None, None, 43)]
    assert to_multiset(
        deltas.groupBy("batch_seq", *PAIR_KEYS).sum("files")
    ) == to_multiset(expected)


def test_common_item_rows_are_indexed_and_probed_without_shuffle(
    spark, small_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    basket_items = distinct_members(Dataset(spark, small_dir).lines())
    items = implication.find_recurring_items(basket_items, 3)
    results = []
    shuffle_bytes = []
    for num_common_items in (1, 500):
        monkeypatch.setattr(implication, "_COMMON_ITEMS", num_common_items)
        find_pairs = partial(
            implication.implied_couples, basket_items, items, 3, 0.8, mutual=True
        )
        shuffle_bytes.append(
            measure_shuffle_bytes(
                spark, lambda: results.append(to_multiset(find_pairs()))
            )
        )
    assert results[0] == results[1] != to_multiset([])
    assert shuffle_bytes[1] < shuffle_bytes[0]
