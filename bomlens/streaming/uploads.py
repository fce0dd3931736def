"""Streaming ingestion of ZIP uploads into the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.functions.members import has_bom_headers
from bomlens.jobs.ingest import extract_archive_lines
from bomlens.operators.joins import drop_matching
from bomlens.schemas import FLAG, LONG, schema_of
from bomlens.sources.archives import WHOLE_ARCHIVE
from bomlens.sources.history import History
from bomlens.sources.journal import Journal
from bomlens.sources.workbooks import (
    REJECTS_SCHEMA,
    decode_sheets,
    find_rejected_files,
    extract_workbook_entries,
)
from bomlens.streaming.inbox import IncrementalJob
from bomlens.tasks import run_concurrently
from bomlens.workspace import materialize

_RECEIPTS_SCHEMA = schema_of(
    archive_id=LONG,
    batch_seq=LONG,
    is_readable=FLAG,
    workbooks=LONG,
    rejected_workbooks=LONG,
    stored_lines=LONG,
)


class UploadConsumer(IncrementalJob):
    """Consumes a stream of archives, writing lines to the history and invalid files to the rejects journal.

    Uploads are identified by `archive_id`, not by path. The receipt is written last, and a redelivered
    upload is skipped if it already has one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.history = History(spark, f"{self.path}/history")
        self.rejects = Journal(spark, f"{self.path}/rejects", REJECTS_SCHEMA)
        self.receipts = Journal(spark, f"{self.path}/receipts", _RECEIPTS_SCHEMA)

    def take_in(self, df: DataFrame, increment_id: str) -> None:
        if increment_id in self.receipts:
            return
        # Detect processed uploads by ID alone, and deduplicate the rest where the entries are shuffled anyway.
        uploads = df.groupBy("archive_id").agg(F.min("batch_seq").alias("batch_seq"))
        seen_ids = materialize(
            uploads.join(self.receipts.read(), "archive_id").select("archive_id"),
            "repeats",
        )
        entries = extract_workbook_entries(drop_matching(df, seen_ids)).dropDuplicates(
            ["archive_id", "member_no"]
        )
        sheets = materialize(decode_sheets(entries), "sheets")
        stored_lines, _ = run_concurrently(
            self.spark,
            lambda: self.history.absorb(increment_id, extract_archive_lines(sheets)),
            lambda: self.rejects.append(increment_id, find_rejected_files(sheets)),
        )
        self.receipts.append(
            increment_id,
            _build_receipts(drop_matching(uploads, seen_ids), sheets, stored_lines),
        )


def _build_receipts(
    uploads: DataFrame, sheets: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    is_workbook = F.col("member_no") != WHOLE_ARCHIVE
    entry_stats = (
        sheets.filter(F.col("chunk_no") == 0)
        .groupBy("archive_id")
        .agg(
            F.min(is_workbook).alias("is_readable"),
            F.count_if(is_workbook).alias("workbooks"),
            F.count_if(is_workbook & ~has_bom_headers()).alias("rejected_workbooks"),
        )
    )
    line_counts = stored_lines.groupBy("archive_id").agg(
        F.count("*").alias("stored_lines")
    )
    return (
        uploads.select("archive_id", "batch_seq")
        .join(entry_stats, "archive_id", "left")
        .join(line_counts, "archive_id", "left")
        .fillna(
            {
                "is_readable": True,
                "workbooks": 0,
                "rejected_workbooks": 0,
                "stored_lines": 0,
            }
        )
    )
