"""Tests for table scan counts and the correctness of scan optimizations. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.operators import rules
from bomlens.operators.groups import GROUP_LIMIT_SETTING
from bomlens.operators.implication import distinct_members
from bomlens.operators.increments import COUNT_DELTAS_SCHEMA, USES_SCHEMA
from bomlens.operators.uses import pair_uses
from bomlens.queries import reports
from bomlens.schemas import RAW_LINES_SCHEMA
from bomlens.sources.journal import Journal
from bomlens.sources.name_index import NameIndex
from bomlens.streaming.pair_metrics import RunningPairMetrics
from tests.brute_force import to_multiset
from tests.builders import (
    DELIVERY,
    make_basket_rows,
    make_bom_rows,
    make_df,
    make_clean_lines,
    write_dataset,
)


class RowReadCounter:
    """Counts the rows Spark reads from instrumented DataFrames using an accumulator."""

    def __init__(self, spark) -> None:
        self.rows = spark.sparkContext.accumulator(0)

    def on(self, df: DataFrame) -> DataFrame:
        accumulator = self.rows
        count_row = F.udf(
            lambda: accumulator.add(1) or True, "boolean", useArrow=False
        ).asNondeterministic()
        return df.filter(count_row())


@pytest.fixture
def meter(spark) -> RowReadCounter:
    return RowReadCounter(spark)


def test_increment_scans_existing_uses_once_and_new_uses_three_times(
    spark, tmp_path, meter, monkeypatch
):
    job = RunningPairMetrics(spark, str(tmp_path))
    original_read = Journal._read

    def instrumented_read(journal, folders):
        df = original_read(journal, folders)
        return meter.on(df) if journal.path.endswith("/uses") else df

    job.take_in(
        make_df(spark, make_basket_rows(["AB"] * 50), RAW_LINES_SCHEMA), "first"
    )
    monkeypatch.setattr(Journal, "_read", instrumented_read)
    job.take_in(
        make_df(spark, make_basket_rows(["AC", "A"], start=49), RAW_LINES_SCHEMA),
        "second",
    )
    assert meter.rows.value == 100 + 3 * 3
    assert to_multiset(
        job.metrics().select("component", "file_occurrence")
    ) == to_multiset([("A", 51), ("B", 50), ("C", 1)])


def test_existing_rows_are_not_shuffled_when_few_file_names_recur(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    journal = Journal(spark, str(tmp_path), USES_SCHEMA)
    for part, start in (("first", 0), ("second", 4999)):
        key_exprs = (
            "0L AS batch_seq",
            "md5(string(id)) AS source_file",
            "'A' AS component",
            "'M' AS material",
        )
        journal.append(part, spark.range(start, start + 5000).selectExpr(*key_exprs))
    index = NameIndex(journal)
    recurring = index.rows_named(index.names_in("second"), before="second")
    recurring.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert recurring.count() == 1


def test_running_metrics_handle_empty_duplicate_and_incomplete_lines(spark, tmp_path):
    first = make_bom_rows(
        1, "a", [("A", "M"), ("A", "M"), (None, "M"), ("", "")]
    ) + make_bom_rows(2, "a", [("A", "N")], batch=1)
    second = (
        make_bom_rows(3, "a", [("A", "M"), ("B", None)], batch=2)
        + make_bom_rows(4, None, [("A", "M")])
        + make_bom_rows(5, "b", [(None, None)])
    )
    job = RunningPairMetrics(spark, str(tmp_path))
    job.take_in(make_df(spark, [], RAW_LINES_SCHEMA), "nothing")
    assert job.metrics().isEmpty()
    for i, rows in enumerate([first, [], second, first]):
        job.take_in(make_df(spark, rows, RAW_LINES_SCHEMA), f"increment-{i}")
    actual = job.metrics().select(
        "component", "material", "file_occurrence", "component_total", "support"
    )
    assert to_multiset(actual) == to_multiset(
        [("A", "M", 2, 2, 1.0), ("A", "N", 1, 2, 0.5), ("", "", 1, 1, 0.5)]
    )


def test_running_metrics_resume_from_per_batch_state(spark, tmp_path):
    uses = [(batch, "F0", "A", "M") for batch in (0, 1)]
    deltas = [
        (batch, *key, 1 - batch)
        for batch in (0, 1)
        for key in (("A", "M"), ("A", None), (None, None))
    ]
    Journal(spark, f"{tmp_path}/uses", USES_SCHEMA).append(
        "first", make_df(spark, uses, USES_SCHEMA)
    )
    Journal(spark, f"{tmp_path}/counts", COUNT_DELTAS_SCHEMA).append(
        "first", make_df(spark, deltas, COUNT_DELTAS_SCHEMA)
    )
    job = RunningPairMetrics(spark, str(tmp_path))
    job.take_in(
        make_df(spark, make_basket_rows(["AB", "A"]), RAW_LINES_SCHEMA), "second"
    )
    assert to_multiset(
        job.metrics().select("component", "file_occurrence", "support")
    ) == to_multiset([("A", 2, 1.0), ("B", 1, 0.5)])


def test_rare_rules_count_baskets_and_items_without_extra_scans(
    spark, meter, monkeypatch
):
    monkeypatch.setattr(
        rules, "distinct_members", lambda lines: meter.on(distinct_members(lines))
    )
    actual = rules.mine_rare_pair_rules(
        make_clean_lines(spark, make_basket_rows(["AB"] * 3 + ["C"] * 7)), threshold=0.5
    )
    assert to_multiset(
        actual.select("if_component", "then_component", "basket_count")
    ) == to_multiset([("A", "B", 3), ("B", "A", 3)])
    assert 0 < meter.rows.value <= 4 * 13


def test_rare_rules_count_identical_and_unnamed_baskets_but_skip_duplicate_and_incomplete_lines(
    spark,
):
    edge_case_rows = (
        make_bom_rows(7, None, [("C", "M")])
        + make_bom_rows(8, "F0", [("A", "M")])
        + make_bom_rows(9, "no keys", [(None, "M"), ("A", None)])
    )
    lines = make_clean_lines(
        spark, make_basket_rows(["ABB", "AB", "AB", "C", ["", ""]]) + edge_case_rows
    )
    actual = rules.mine_rare_pair_rules(lines, threshold=0.6).select(
        "if_component", "basket_count", "confidence", "lift"
    )
    assert to_multiset(actual) == to_multiset([("A", 3, 1.0, 2.0), ("B", 3, 1.0, 2.0)])
    assert rules.mine_rare_pair_rules(make_clean_lines(spark, [])).isEmpty()


def test_catalog_computes_list_sizes_without_scanning_uses_or_labels(
    spark, tmp_path, meter, monkeypatch
):
    original_label_pairs = reports.label_pairs
    monkeypatch.setattr(reports, "pair_uses", lambda lines: meter.on(pair_uses(lines)))
    monkeypatch.setattr(
        reports, "label_pairs", lambda *tables: meter.on(original_label_pairs(*tables))
    )
    reports.pair_catalog(
        spark, write_dataset(tmp_path, bom_lines=make_basket_rows(["AB"] * 5))
    )
    # Counting files scans the ten usage rows twice. Everything else is lazy until an action runs on the catalog.
    assert meter.rows.value == 2 * 10


@pytest.mark.parametrize("group_limit", ["1", "1000"])
def test_catalog_handles_duplicate_empty_and_incomplete_lines(
    spark, tmp_path, configure, group_limit
):
    configure({GROUP_LIMIT_SETTING: group_limit})
    history = make_bom_rows(
        1,
        "B9",
        [
            ("A", "M", "first"),
            ("A", "M", "again"),
            (None, "M", "no key"),
            ("B", "M", None),
        ],
    )
    delivery = make_bom_rows(
        2, "B10", [("A", "M"), ("", "")], 1, DELIVERY
    ) + make_bom_rows(3, "B9", [("A", "M")], 1, DELIVERY)
    data_dir = write_dataset(
        tmp_path, bom_lines=history + delivery, critical_list=[("a",), (None,), ("A",)]
    )
    actual = reports.pair_catalog(spark, data_dir).drop(
        "material", "support", "confidence", "highlight"
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("A", 2, "B10, B9", "first", "Critical", "Not Rare"),
            ("", 1, "B10", "", "Safe", "New"),
        ]
    )
