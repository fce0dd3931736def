"""Tests for streaming jobs under failures, restarts and duplicate input."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from bomlens import schemas
from bomlens.queries import loading
from bomlens.queries.dataset import Dataset
from bomlens.streaming.alerts import PairAlerts
from bomlens.streaming.deliveries import DeliveryConsumer
from bomlens.streaming.inbox import Inbox
from bomlens.streaming.intake import IntakeMonitor
from bomlens.streaming.pair_metrics import RunningPairMetrics
from bomlens.streaming.uploads import UploadConsumer
from bomlens.streaming.zip_inbox import ZipInbox
from tests.brute_force import assert_matches_sql, to_multiset
from tests.builders import (
    HEADERS,
    make_basket_rows,
    make_critical_ids,
    make_df,
    make_clean_lines,
    make_edge_case_archives,
)
from tests.faults import stopped_before


@pytest.fixture
def state(tmp_path) -> str:
    return str(tmp_path / "state")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that posts rows to the inbox one or more times, then runs a job on all pending input."""

    def post_and_process(job, rows, schema=schemas.RAW_LINES_SCHEMA, times=1):
        inbox = Inbox(spark, str(tmp_path / "inbox"), schema)
        for _ in range(times):
            inbox.post(make_df(spark, rows, schema).coalesce(2))
        job.catch_up(inbox.stream())

    return post_and_process


@pytest.mark.parametrize(("journal", "part"), [("counts", ""), ("reports", "batch-5")])
def test_each_delivery_is_labelled_once_against_prior_deliveries(
    spark, state, feed, journal, part
):
    first = make_basket_rows(["AB", "A"], batch=1)
    second = make_basket_rows(["AC"], start=1, batch=3)
    third = make_basket_rows(["C"], start=7, batch=5)
    fourth = make_basket_rows(["BD"], start=8, batch=6)

    def make_job() -> DeliveryConsumer:
        return DeliveryConsumer(
            spark, state, make_critical_ids(spark, "c"), threshold=0.6
        )

    with stopped_before(journal, part):
        feed(make_job(), first + second + third)
    feed(make_job(), third + fourth, times=2)
    assert to_multiset(
        make_job().reports.read().drop("material", "component_total", "confidence")
    ) == to_multiset(
        [
            (3, "A", 2, 1.0, "Not Rare", "Safe"),
            (3, "C", 1, 0.5, "New", "Critical"),
            (5, "C", 2, 0.66667, "Not Rare", "Critical"),
            (6, "B", 2, 0.5, "Rare", "Safe"),
            (6, "D", 1, 0.25, "New", "Safe"),
        ]
    )
    assert make_job().history.read().count() == len(first + second + third + fourth)


def test_delivery_consumer_resumes_from_batch_history(spark, state, feed):
    job = DeliveryConsumer(spark, state, make_critical_ids(spark))
    job.history.absorb("start", make_clean_lines(spark, make_basket_rows(["A"])))
    feed(job, make_basket_rows(["AB"], start=1, batch=1))
    report_df = job.reports.read().select("component", "file_occurrence", "status")
    assert to_multiset(report_df) == to_multiset(
        [("A", 2, "Not Rare"), ("B", 1, "New")]
    )


def test_streaming_metrics_match_batch_metrics(spark, odd_dir, state, tmp_path):
    raw_df = Dataset(spark, odd_dir).table("bom_lines")
    inbox = Inbox(spark, str(tmp_path / "inbox"), schemas.RAW_LINES_SCHEMA)
    inbox.post(raw_df.repartition(3))
    with stopped_before("counts", "increment-1"):
        RunningPairMetrics(spark, state).catch_up(inbox.stream(max_files=1))
    inbox.post(raw_df.filter("row_seq < 5"))
    job = RunningPairMetrics(spark, state)
    job.catch_up(inbox.stream(max_files=1))
    assert_matches_sql(job.metrics().drop("status"), odd_dir, "metrics_report")


def test_alerts_are_deduplicated_by_file_and_pair(spark, state, feed):
    def make_job() -> PairAlerts:
        return PairAlerts(
            spark,
            state,
            make_clean_lines(spark, make_basket_rows(["AB"])),
            make_critical_ids(spark, "B", "D"),
        )

    feed(make_job(), make_basket_rows(["ABCC"]))
    with stopped_before("alerts"):
        feed(make_job(), make_basket_rows(["CD"]))
    feed(make_job(), make_basket_rows(["C", "C"]), times=2)
    assert to_multiset(make_job().alerts.read().drop("material")) == to_multiset(
        [
            ("F0", "B", False, "Critical"),
            ("F0", "C", True, "Safe"),
            ("F0", "D", True, "Critical"),
            ("F1", "C", True, "Safe"),
        ]
    )


def test_intake_counts_recover_after_failure(spark, state, feed):
    received_at = datetime(2018, 11, 4, 0, 30)
    deliveries_df = make_df(
        spark, [(1, received_at), (4, datetime(2019, 2, 1))], schemas.DELIVERIES_SCHEMA
    )
    members = [
        (1, 1, "z", "first.xlsx", datetime(2018, 11, 1), HEADERS),
        (2, 4, "z", "on time.xlsx", received_at, ["Component"]),
        (3, 3, "z", "late.xlsx", datetime(2018, 11, 4, 0, 29), HEADERS),
        (4, 4, "z", "undated.xlsx", None, None),
        (5, 4, "z", "notes.txt", received_at, None),
    ]
    feed(
        IntakeMonitor(spark, state, deliveries_df), members[:2], schemas.MEMBERS_SCHEMA
    )
    with stopped_before("counts"):
        feed(
            IntakeMonitor(spark, state, deliveries_df),
            members[2:3],
            schemas.MEMBERS_SCHEMA,
        )
    job = IntakeMonitor(spark, state, deliveries_df)
    feed(job, members[3:], schemas.MEMBERS_SCHEMA)
    assert to_multiset(job.counts()) == to_multiset(
        [("2018-11", 3, 1, 1), ("unknown", 1, 1, 0)]
    )


def test_each_upload_gets_exactly_one_receipt(spark, odd_dir, state, feed):
    uploads = make_edge_case_archives()
    with stopped_before("receipts"):
        feed(UploadConsumer(spark, state), uploads[:3], schemas.ARCHIVES_SCHEMA)
    job = UploadConsumer(spark, state)
    feed(job, uploads[1:], schemas.ARCHIVES_SCHEMA, times=2)
    assert sorted(job.receipts.read().collect()) == [
        (1, 3, True, 7, 4, 5),
        (2, 3, True, 0, 0, 0),
        (3, 3, True, 2, 0, 3),
        (4, 0, False, 0, 0, 0),
        (5, 0, True, 7, 4, 5),
        (6, 4, False, 0, 0, 0),
    ]
    history_df = job.history.read().select("archive_id", *loading.LINE_OUTPUT_COLUMNS)
    assert to_multiset(history_df) == to_multiset(
        loading.ingest_archives(spark, odd_dir)
    )
    assert job.rejects.read().count() == 10


def test_each_upload_to_same_path_gets_receipt_even_if_overwritten_during_downtime(
    spark, state, tmp_path
):
    upload = tmp_path / "drop" / "delivery.zip"
    upload.parent.mkdir()

    def make_inbox() -> ZipInbox:
        return ZipInbox(str(upload.parent), UploadConsumer(spark, state))

    make_inbox().catch_up()
    upload.write_bytes(make_edge_case_archives()[1][-1])
    with stopped_before("history"):
        make_inbox().catch_up()
    for _ in range(2):
        upload.write_bytes(make_edge_case_archives()[4][-1])
        make_inbox().catch_up()
    make_inbox().catch_up()
    expected_receipts = [
        (1, 1, True, 7, 4, 5),
        (2, 2, True, 2, 0, 3),
        (3, 3, True, 2, 0, 3),
    ]
    assert sorted(make_inbox().job.receipts.read().collect()) == expected_receipts
    assert to_multiset(make_inbox().uploads().select("archive_path")) == {
        (f"file:{upload}",): 3
    }
    assert list(upload.parent.iterdir()) == [upload]


@pytest.mark.parametrize("table", ["history", "uses", "alerts"])
def test_micro_batch_with_only_new_file_names_does_not_scan_earlier_lines(
    spark, state, feed, table
):
    job_factories = {
        "history": lambda: DeliveryConsumer(spark, state, make_critical_ids(spark)),
        "uses": lambda: RunningPairMetrics(spark, state),
        "alerts": lambda: PairAlerts(
            spark, state, make_clean_lines(spark, []), make_critical_ids(spark)
        ),
    }
    job = job_factories[table]()
    feed(job, make_basket_rows(["AB"]))
    # Corrupt the first part so that any attempt to read it fails.
    for file in Path(state, table).glob("0*/*.parquet"):
        file.write_bytes(b"unreadable")
    feed(job, make_basket_rows(["AC"], start=1, batch=1))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        feed(job, make_basket_rows(["AD"], batch=2))
