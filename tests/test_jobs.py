"""End-to-end job tests covering outputs, failure recovery and idempotency."""

from __future__ import annotations

from collections import defaultdict
from itertools import islice

import pytest
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.jobs.compare import compare_delivery
from bomlens.jobs.delivery import prepare_delivery
from bomlens.jobs.mine import mine_delivery
from bomlens.jobs.quick_rules import limit_workbook_entries
from bomlens.jobs.upkeep import FlaggedPairs, PairTotals, StoredItemsets
from bomlens.queries import insights, runs
from bomlens.queries.dataset import Dataset
from bomlens.schemas import ARCHIVES_SCHEMA
from bomlens.sources.history import History
from bomlens.sources.sinks import ReportFolder
from tests import brute_force
from tests.brute_force import assert_matches_sql, to_multiset, select
from tests.builders import (
    DELIVERY,
    HEADERS,
    make_basket_rows,
    make_bom_rows,
    make_critical_ids,
    make_clean_lines,
    make_workbook,
    write_dataset,
    make_zip,
)
from tests.faults import stopped_before


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def decoded_dir(data_dir, tmp_path) -> str:
    """Decode the archives and the critical workbook into tables that the reference SQL can query."""
    lines = brute_force.build_raw_lines(brute_force.iter_archived_sheets(data_dir))
    return write_dataset(
        tmp_path,
        bom_lines=lines,
        critical_list=zip(brute_force.read_critical_ids(data_dir)),
    )


def test_comparison_from_archives(spark, data_dir, decoded_dir):
    assert_matches_sql(
        runs.compare_delivery_job(spark, data_dir), decoded_dir, "merged_report"
    )


def test_mining_from_archives(spark, data_dir, decoded_dir):
    assert_matches_sql(
        runs.mine_delivery_job(spark, data_dir), decoded_dir, "pair_catalog"
    )


def test_sample_rules_use_first_five_workbooks(spark, data_dir):
    historical = (
        entry
        for entry in brute_force.iter_archived_sheets(data_dir)
        if entry[0]["source_type"] != DELIVERY
    )
    baskets = defaultdict(set)
    for *_, name, _, code, material, _ in brute_force.build_raw_lines(
        islice(historical, 5)
    ):
        if code and material:
            baskets[name].add((brute_force.component(code), brute_force.tidy(material)))
    counts = brute_force.count_itemsets(baskets.values(), 2)
    total = len(baskets)
    expected = [
        (
            antecedent[0],
            consequent[1],
            joint_count / total,
            confidence,
            confidence / (counts[consequent,] / total),
        )
        for itemset, joint_count in counts.items()
        if len(itemset) == 2
        for antecedent, consequent in (itemset, itemset[::-1])
        if (confidence := joint_count / counts[antecedent,]) >= 0.5
    ]
    assert to_multiset(runs.sample_rules_job(spark, data_dir)) == to_multiset(expected)


def test_refresh_critical_flags_returns_changed_flags(spark, data_dir):
    critical_ids = set(map(brute_force.tidy, brute_force.read_critical_ids(data_dir)))
    pairs = select(
        data_dir,
        "SELECT component, material, critical_flag, file_occurrence FROM pairs",
    )
    flagged = [
        (code, material, old, "Critical" if code in critical_ids else "Safe", n)
        for code, material, old, n in pairs
    ]
    assert to_multiset(runs.refresh_critical_flags(spark, data_dir)) == to_multiset(
        row for row in flagged if row[2] != row[3]
    )


@pytest.mark.parametrize(
    ("job", "absorbed"), [(compare_delivery, "is_new"), (mine_delivery, "true")]
)
def test_retry_after_failure_appends_to_history_exactly_once(
    spark, odd_dir, tmp_path, job, absorbed
):
    dataset = Dataset(spark, odd_dir)
    history = History(spark, str(tmp_path / "history"))
    job_args = (
        dataset.lines(),
        dataset.critical(),
        ReportFolder(spark, str(tmp_path)),
        history,
    )
    with stopped_before("history", "delivery"):
        job(*job_args)
    job(*job_args)
    for name, df in job(*job_args).items():
        assert_matches_sql(df, odd_dir, name)
    source_sql = (
        f"lines JOIN pairs USING (component, material) WHERE NOT incoming OR {absorbed}"
    )
    stored_df = history.read().select("file_seq", "row_seq")
    assert to_multiset(stored_df) == to_multiset(
        select(odd_dir, f"SELECT file_seq, row_seq FROM {source_sql}")
    )


def test_redelivered_archive_is_a_new_batch_but_retry_is_idempotent(spark, tmp_path):
    reports = ReportFolder(spark, str(tmp_path))
    history = History(spark, str(tmp_path / "history"))
    for batch, status, expected_count in [
        (1, "New", 1),
        (2, "Not Rare", 2),
        (2, "Not Rare", 2),
    ]:
        lines = make_clean_lines(
            spark, make_basket_rows(["A"], batch=batch, side=DELIVERY)
        )
        tables = compare_delivery(
            lines, make_critical_ids(spark, "A"), reports, history, policy="all"
        )
        assert to_multiset(
            tables["incoming_report"].select("status", "critical_flag")
        ) == {(status, "Critical"): 1}
        assert history.read().count() == expected_count


def test_empty_delivery_reads_full_history_and_writes_no_partition(spark, tmp_path):
    history = History(spark, str(tmp_path))
    for rows in (
        make_basket_rows(["A"]),
        make_basket_rows(["B"], start=1, batch=1, side=DELIVERY),
        [],
    ):
        delivery = prepare_delivery(make_clean_lines(spark, rows), history)
        delivery.absorb_into(history, "novel")
    assert to_multiset(
        delivery.with_history.select("component", "source_type")
    ) == to_multiset(zip("AB", ["Historical"] * 2))
    assert len(history.names()) == 2


def test_archives_far_beyond_workbook_limit_are_not_read(spark):
    zip_bytes = make_zip([("a.xlsx", make_workbook(HEADERS))])
    content = (
        F.when(F.col("id") < 9, b"")
        .when(F.col("id") < 50, zip_bytes)
        .otherwise(F.raise_error(F.lit("opened")))
    )
    archives = spark.range(1000).select(
        "id", F.lit(0).cast("long"), F.lit("Historical"), F.lit("x.zip"), content
    )
    entries = limit_workbook_entries(archives.toDF(*ARCHIVES_SCHEMA.names), 5)
    assert sorted(
        row.archive_id for row in entries.filter("member_no > 0").collect()
    ) == [9, 10, 11, 12, 13]


def test_warnings_roll_up_through_skipped_levels_and_dropped_rows(spark, tmp_path):
    headers = ["Level", *HEADERS[:2]]
    rows = [
        [1, "KM1", "a"],
        [2, "KM2", None],
        [5, "KM3", "a"],
        ["x", "KM3", "a"],
        [3, "KM4", "a"],
        [4, "KM1", "a"],
    ]
    nested_bom = make_workbook(headers, *rows, ["01", "KM3", "a"])
    single_row_bom = make_workbook(headers, [9, "KM1", "a"])
    archives = [
        (
            1,
            0,
            "Historical",
            "old.zip",
            make_zip([("H.xlsx", make_workbook(HEADERS[:2], ["KM1", "a"]))]),
        ),
        (
            2,
            1,
            DELIVERY,
            "new.zip",
            make_zip([("N.xlsx", nested_bom), ("N.xlsx", single_row_bom)]),
        ),
    ]
    data_dir = write_dataset(
        tmp_path,
        bom_archives=archives,
        critical_workbook=[("c", make_workbook(["ItemID"], ["KM1"]))],
    )
    actual = insights.assembly_warning_rollup(spark, data_dir).collect()
    assert sorted((*row[1:3], *row[9:]) for row in actual) == [
        (1, 2, 1, None, 3, 2, 0, 1),
        (1, 4, 5, 3, 0, 0, 0, 0),
        (1, 6, 3, 3, 1, 0, 0, 1),
        (1, 7, 4, 6, 0, 0, 0, 0),
        (1, 8, 1, None, 0, 0, 0, 0),
        (2, 2, 9, None, 0, 0, 0, 0),
    ]


def test_delivery_stays_pending_until_appended_to_history(spark, tmp_path):
    history = History(spark, str(tmp_path))
    first_rows, second_rows = (
        make_basket_rows([item], start=n, batch=n, side=DELIVERY)
        for n, item in enumerate("AB")
    )
    first = prepare_delivery(make_clean_lines(spark, first_rows), history)
    assert (
        prepare_delivery(
            make_clean_lines(spark, first_rows + second_rows), history
        ).lines.count()
        == 2
    )
    history.absorb(first.name, first.lines)
    second = prepare_delivery(
        make_clean_lines(spark, first_rows + second_rows), history
    )
    assert to_multiset(
        second.with_history.select("component", "source_type")
    ) == to_multiset([("A", "Historical"), ("B", DELIVERY)])


def test_rejects_mismatched_history_baseline(spark, tmp_path):
    history = History(spark, str(tmp_path))
    prepare_delivery(make_clean_lines(spark, make_basket_rows(["AB"])), history)
    with pytest.raises(InputError, match="started from other history lines"):
        prepare_delivery(make_clean_lines(spark, make_basket_rows(["AC"])), history)


def test_pair_totals_merge_three_deliveries_with_failure_and_retry(spark, tmp_path):
    totals = PairTotals(spark, str(tmp_path))
    totals.merge(
        "start",
        make_clean_lines(
            spark,
            make_bom_rows(
                1, "F", [("A", "M", ""), ("A", "M", "later"), ("B", "M", "b")]
            ),
        ),
    )
    retried_lines = make_clean_lines(
        spark,
        make_bom_rows(2, "F", [("A", "M", "again"), ("C", "M", "c")])
        + make_bom_rows(3, "G", [("A", "M")]),
    )
    with stopped_before("totals"):
        totals.merge("spring", retried_lines)
    totals.merge("spring", retried_lines)
    totals.merge(
        "summer",
        make_clean_lines(spark, make_bom_rows(4, "G", [("A", "M"), ("D", "M")])),
    )
    totals.merge("spring", retried_lines)
    assert to_multiset(totals.read().drop("material")) == to_multiset(
        [
            ("A", 5, 2, "", "updated"),
            ("B", 1, 1, "b", "unchanged"),
            ("C", 1, 1, "c", "unchanged"),
            ("D", 1, 1, "", "inserted"),
        ]
    )


def test_failed_merge_can_be_retried_after_another_delivery(spark, tmp_path):
    totals = PairTotals(spark, str(tmp_path))
    lines = make_clean_lines(spark, make_basket_rows(["A"]))
    with stopped_before("totals"):
        totals.merge("spring", lines)
    totals.merge("summer", lines)
    totals.merge("spring", lines)
    assert to_multiset(totals.read().select("total_count", "file_occurrence")) == {
        (2, 1): 1
    }


def test_critical_list_update_is_idempotent_and_can_be_rolled_back(spark, tmp_path):
    pairs = FlaggedPairs(spark, str(tmp_path))
    pairs.rebuild(
        make_clean_lines(spark, make_basket_rows(["AB", "AC"])),
        make_critical_ids(spark, "a"),
    )
    for _ in range(2):
        pairs.apply_edition(make_critical_ids(spark, "B", "b"))
        assert to_multiset(pairs.changes()) == to_multiset(
            [("A", "M", "Critical", "Safe", 2), ("B", "M", "Safe", "Critical", 1)]
        )
    pairs.apply_edition(make_critical_ids(spark, "a"))
    flags = dict(pairs.read().select("component", "critical_flag").collect())
    assert flags == {"A": "Critical", "B": "Safe", "C": "Safe"}


def test_itemset_refresh_reports_changes_with_exact_counts(spark, tmp_path):
    history = make_clean_lines(spark, make_basket_rows(["A", "AC"]))
    delivery = make_clean_lines(
        spark, make_basket_rows(["B", "AB", "D"], start=1, side=DELIVERY)
    )
    itemset_store = StoredItemsets(spark, str(tmp_path), min_support=0.5)
    for _ in range(2):
        changes = itemset_store.refresh("spring", history, delivery)
        assert to_multiset(
            changes.selectExpr("array_join(items.component, '')", *changes.columns[1:])
        ) == to_multiset(
            [
                ("A", 2, 3, "stayed"),
                ("B", 0, 2, "entered"),
                ("AB", 0, 2, "entered"),
                ("C", 1, 1, "left"),
                ("AC", 1, 1, "left"),
            ]
        )
    assert itemset_store.read().count() == 3
