"""Workbook counts for monitoring ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bomlens.functions.members import has_bom_headers, is_workbook_path
from bomlens.schemas import LONG, TEXT, schema_of
from bomlens.sources.journal import Journal
from bomlens.streaming.inbox import StreamJob
from bomlens.workspace import materialize, releasing_working_tables

_COUNTS_SCHEMA = schema_of(
    saved_month=TEXT, workbooks=LONG, unusable_workbooks=LONG, late_workbooks=LONG
)


def compute_intake_counts(members: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count total, unusable and late workbooks by the month they were saved.

    A workbook is late if it was saved before the previous delivery was received. That timestamp is looked
    up in an array with one entry per delivery. `members` may be a batch or streaming DataFrame.
    """
    calendar = deliveries.agg(
        F.collect_list(F.struct("batch_seq", "received_at"))
    ).scalar()
    previous_delivery = F.array_max(
        F.filter("calendar", lambda entry: entry["batch_seq"] < F.col("batch_seq"))
    )
    saved_month = F.coalesce(
        F.substring_index(F.col("saved_at").cast("string"), "-", 2), F.lit("unknown")
    )
    return (
        members.filter(is_workbook_path(F.col("member_path")))
        .withColumn("calendar", calendar)
        .withColumn("is_late", F.col("saved_at") < previous_delivery["received_at"])
        .groupBy(saved_month.alias("saved_month"))
        .agg(
            F.count("*").alias("workbooks"),
            F.count_if(~has_bom_headers()).alias("unusable_workbooks"),
            F.count_if("is_late").alias("late_workbooks"),
        )
    )


class IntakeMonitor(StreamJob):
    """Aggregates a stream of archive entries. State is one row per month, so no watermark is needed."""

    def __init__(self, spark: SparkSession, path: str, deliveries: DataFrame) -> None:
        super().__init__(spark, path)
        self.deliveries = deliveries
        self._versions = Journal(spark, f"{self.path}/counts", _COUNTS_SCHEMA)

    def counts(self) -> DataFrame:
        """Return the result of `compute_intake_counts` for all entries processed so far."""
        return self._versions.latest()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            compute_intake_counts(stream, self.deliveries)
            .writeStream.outputMode("complete")
            .foreachBatch(self._store)
        )

    @releasing_working_tables()
    def _store(self, counts: DataFrame, batch_id: int) -> None:
        # Materialize even if this version already exists: Spark only updates its state when the counts are computed.
        self._versions.append(f"increment-{batch_id}", materialize(counts, "intake"))
