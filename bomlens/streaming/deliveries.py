"""Label incoming deliveries and merge them into the history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bomlens.jobs.ingest import decode_entries
from bomlens.operators.clean import clean_lines
from bomlens.operators.increments import (
    COUNT_DELTAS_SCHEMA,
    compute_file_count_deltas,
    label_deliveries,
)
from bomlens.operators.joins import drop_matching
from bomlens.schemas import DOUBLE, LOAD_ORDER, LONG, PAIR_KEYS, TEXT, schema_of
from bomlens.settings import RARITY_THRESHOLD, require_fraction
from bomlens.sources.history import ABSORB_ALL, History, require_policy
from bomlens.sources.journal import Journal
from bomlens.sources.name_index import NameIndex
from bomlens.sources.workbooks import REJECTS_SCHEMA, extract_workbook_entries
from bomlens.streaming.inbox import IncrementalJob
from bomlens.tasks import run_concurrently
from bomlens.workspace import materialize

_LABEL_TYPES = {
    "support": DOUBLE,
    "confidence": DOUBLE,
    "status": TEXT,
    "critical_flag": TEXT,
}


class DeliveryConsumer(IncrementalJob):
    """Consumes a stream of raw lines in which each `batch_seq` identifies one delivery.

    Pairs are scored over their delivery plus the history, and reports are immutable once written.
    Deliveries must be posted in full and in ascending order; several may be pending at once. Late-arriving
    lines are merged into the history and count only in subsequent reports. If the history is empty,
    the first delivery bootstraps it and gets no report. Each micro-batch reads the aggregated counts,
    and reads history lines only from the parts that contain one of its file names.
    """

    REPORT = schema_of(
        batch_seq=LONG,
        component=TEXT,
        material=TEXT,
        file_occurrence=LONG,
        component_total=LONG,
        **_LABEL_TYPES,
    )
    REPORTS_FIRST_DELIVERY = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        critical: DataFrame,
        threshold: float = RARITY_THRESHOLD,
        policy: str = ABSORB_ALL,
    ) -> None:
        super().__init__(spark, path)
        require_fraction("the rarity threshold", threshold)
        require_policy(policy)
        self.critical = critical
        self.threshold = threshold
        self.policy = policy
        self.history = History(spark, f"{self.path}/history")
        self.reports = Journal(spark, f"{self.path}/reports", self.REPORT)
        self._gains = Journal(spark, f"{self.path}/counts", COUNT_DELTAS_SCHEMA)
        self._index = NameIndex(self.history)

    def take_in(self, df: DataFrame, increment: str) -> None:
        has_duplicates_by_batch = _detect_duplicates_by_batch(df)
        lines_df = clean_lines(
            df.distinct() if any(has_duplicates_by_batch.values()) else df
        )
        self._take_lines(lines_df, sorted(has_duplicates_by_batch), increment)

    def _take_lines(
        self, lines_df: DataFrame, batches: Sequence[int], increment: str
    ) -> None:
        """Process deliveries in order. ABSORB_ALL needs only one pass, as each history state is known up front."""
        for group in (
            [batches]
            if batches and self.policy == ABSORB_ALL
            else [[batch] for batch in batches]
        ):
            self._consume(lines_df, group, part=f"{increment}-from-{group[0]}")

    def _consume(
        self, incoming_df: DataFrame, batches: Sequence[int], part: str
    ) -> None:
        in_batch_range = F.col("batch_seq").between(batches[0], batches[-1])
        names_df = materialize(
            incoming_df.filter(in_batch_range).select("source_file").distinct(),
            "arriving-names",
        )
        prior_lines_df = self._index.rows_named(names_df, before=part)
        # Materialize the few already ingested keys so the anti join doesn't shuffle the incoming lines.
        ingested_keys_df = materialize(
            prior_lines_df.filter(in_batch_range).select(*LOAD_ORDER), "posted-lines"
        )
        lines_df = drop_matching(incoming_df.filter(in_batch_range), ingested_keys_df)
        appended_df = self.history.absorb(part, lines_df, self.policy)
        self._count_new_parts()

        skip_first_report = (
            self.history.names()[0] == part and not self.REPORTS_FIRST_DELIVERY
        )
        existing_reports = self.reports.names()
        pending_batches = [
            batch
            for batch in batches[skip_first_report:]
            if f"batch-{batch}" not in existing_reports
        ]
        if not pending_batches:
            return
        if self.policy == ABSORB_ALL:
            lines_df = appended_df
            deltas_df = self._gains.parts(part)
        else:
            deltas_df = compute_file_count_deltas(lines_df, prior_lines_df)
        labels_df = label_deliveries(
            deltas_df, self._gains.read(before=part), self.critical, self.threshold
        )
        labels_df = materialize(
            self._describe(labels_df, lines_df, batches[0]).sortWithinPartitions(
                "batch_seq"
            ),
            "labels",
        )
        run_concurrently(
            self.spark,
            *[
                partial(self._write_report, labels_df, batch)
                for batch in pending_batches
            ],
        )

    def _count_new_parts(self) -> None:
        """Backfill count deltas for history parts that lack them, including parts written by a batch job."""
        counted_parts = self._gains.names()
        for part in self.history.names():
            if part not in counted_parts:
                prior_lines_df = self._index.rows_named(
                    self._index.names_in(part), before=part
                )
                self._gains.append(
                    part,
                    compute_file_count_deltas(self.history.parts(part), prior_lines_df),
                )

    def _describe(
        self, labels_df: DataFrame, lines_df: DataFrame, first_batch: int
    ) -> DataFrame:
        """Hook for adding REPORT columns beyond metrics and labels, using the lines from `first_batch` onward."""
        return labels_df

    def _write_report(self, labels_df: DataFrame, batch: int) -> None:
        self.reports.append(
            f"batch-{batch}", labels_df.filter(F.col("batch_seq") == batch)
        )


class ZipDeliveryConsumer(DeliveryConsumer):
    """A delivery consumer for a stream of archives, such as a `ZipInbox`. Invalid files are recorded in `rejects`.

    Every delivery gets a report, including the first. Reports also include the source file of each pair's first
    line in the delivery, and the pair's cumulative line count across deliveries.
    """

    REPORT = schema_of(
        delivery_no=LONG,
        component=TEXT,
        material=TEXT,
        source_file=TEXT,
        total_count=LONG,
        file_occurrence=LONG,
        **_LABEL_TYPES,
    )
    REPORTS_FIRST_DELIVERY = True

    @property
    def rejects(self) -> Journal:
        """The journal of rejected archives and workbooks, with rejection reasons."""
        return Journal(self.spark, f"{self.path}/rejects", REJECTS_SCHEMA)

    def take_in(self, df: DataFrame, increment: str) -> None:
        lines_df, rejects_df = decode_entries(extract_workbook_entries(df))
        self.rejects.append(increment, rejects_df)
        self._take_lines(
            lines_df,
            sorted(row[0] for row in df.select("batch_seq").distinct().collect()),
            increment,
        )

    def _describe(
        self, labels_df: DataFrame, lines_df: DataFrame, first_batch: int
    ) -> DataFrame:
        prior_reports_df = self.reports.read().filter(
            F.col("delivery_no") < first_batch
        )
        prior_df = prior_reports_df.groupBy(*PAIR_KEYS).agg(
            F.max("total_count").alias("lines_before")
        )
        counts_df = lines_df.groupBy("batch_seq", *PAIR_KEYS).agg(
            F.count("*").alias("own_lines"),
            F.min_by("source_file", F.struct(*LOAD_ORDER)).alias("source_file"),
        )
        running_total = F.sum("own_lines").over(
            Window.partitionBy(*PAIR_KEYS).orderBy("batch_seq")
        )
        totals_df = counts_df.join(prior_df, list(PAIR_KEYS), "left").withColumn(
            "total_count", F.zeroifnull("lines_before") + running_total
        )
        return labels_df.join(totals_df, ["batch_seq", *PAIR_KEYS]).withColumn(
            "delivery_no", F.col("batch_seq")
        )


def _detect_duplicates_by_batch(df: DataFrame) -> dict[int, bool]:
    """Return whether each batch has duplicate rows. Row numbers are packed into 64-bit bitmaps before the shuffle."""
    distinct_count = F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(row_seq & 63))")))
    buckets = df.groupBy("batch_seq", "file_seq", F.shiftright("row_seq", 6))
    flags_df = buckets.agg((F.count("*") > distinct_count).alias("has_copies"))
    return dict(flags_df.groupBy("batch_seq").agg(F.max("has_copies")).collect())
