"""The five reports that compare a delivery with the history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomlens.functions.labels import classify_rarity, is_incoming
from bomlens.operators.classify import get_first_uses_with_descriptions, label_pairs
from bomlens.operators.metrics import METRICS, count_files_by_side
from bomlens.operators.uses import get_first_use_candidates, pair_uses
from bomlens.schemas import LOAD_ORDER, PAIR_KEYS
from bomlens.settings import RARITY_THRESHOLD
from bomlens.workspace import materialize

_PAIR_DETAIL_COLUMNS = (
    *PAIR_KEYS,
    "description",
    "source_file",
    "source_type",
    "critical_flag",
)


class Comparison:
    """Builds comparison reports from the cleaned historical and incoming lines.

    Metrics always cover history and delivery together, even in the historical report. Whether a
    pair is new depends on the history alone.
    """

    def __init__(
        self, lines: DataFrame, critical: DataFrame, threshold: float = RARITY_THRESHOLD
    ) -> None:
        self.lines = lines
        self.critical = critical
        self.threshold = threshold

    def historical_report(self) -> DataFrame:
        """Return each pair in the history with its first historical line."""
        return _select_history_columns(self._describe(~is_incoming()))

    def incoming_report(self) -> DataFrame:
        """Return each pair in the delivery with its first incoming line and an `is_new` flag."""
        uses = pair_uses(self.lines, may_lead=is_incoming())
        first_uses = get_first_uses_with_descriptions(
            get_first_use_candidates(uses), self.lines.filter(is_incoming())
        )
        return _select_incoming_columns(
            first_uses.join(
                self._label(uses).filter(F.col("incoming_files") > 0), list(PAIR_KEYS)
            )
        )

    def merged_report(self) -> DataFrame:
        """Return the historical and incoming reports as one table, with incoming rows highlighted."""
        return _merged(self._sides())

    def total_count_report(self) -> DataFrame:
        """Return each pair with its line count. The status reflects rarity only and is never "New"."""
        return self._total_count(
            self._describe(
                F.lit(True), without=("source_file", "source_type", "highlight")
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all five reports by name, derived from one materialized table to avoid recomputation."""
        is_first = (
            F.row_number().over(
                Window.partitionBy(*PAIR_KEYS).orderBy(*LOAD_ORDER, "highlight")
            )
            == 1
        )
        pair_sides = materialize(
            self._sides().withColumn("is_first", is_first).drop(*LOAD_ORDER),
            "pair-sides",
        )
        unique_pairs = pair_sides.filter(~F.col("highlight") | F.col("is_new"))
        return {
            "historical_report": _select_history_columns(
                pair_sides.filter(~F.col("highlight"))
            ),
            "incoming_report": _select_incoming_columns(pair_sides.filter("highlight")),
            "merged_report": _merged(pair_sides),
            "metrics_report": unique_pairs.select(*PAIR_KEYS, *METRICS),
            "total_count_report": self._total_count(pair_sides.filter("is_first")),
        }

    @cached_property
    def _uses(self) -> DataFrame:
        return pair_uses(self.lines)

    @cached_property
    def _pairs(self) -> DataFrame:
        return self._label(self._uses)

    def _label(self, uses: DataFrame) -> DataFrame:
        return label_pairs(count_files_by_side(uses), self.critical, self.threshold)

    def _describe(
        self, side_filter: Column, *extra_keys: str, without: Sequence[str] = ()
    ) -> DataFrame:
        """Return the pairs matching `side_filter` with their first matching line, metrics and labels."""
        uses = (
            get_first_use_candidates(self._uses)
            .filter(side_filter)
            .withColumn("highlight", is_incoming())
        )
        first_uses = get_first_uses_with_descriptions(
            uses.drop(*without), self.lines.filter(side_filter), *extra_keys
        )
        return first_uses.join(self._pairs, list(PAIR_KEYS))

    def _sides(self) -> DataFrame:
        return self._describe(F.lit(True), "highlight")

    def _total_count(self, pairs: DataFrame) -> DataFrame:
        return pairs.select(
            *PAIR_KEYS,
            F.col("line_count").alias("total_count"),
            "description",
            "critical_flag",
            *METRICS,
            classify_rarity(F.col("support"), self.threshold).alias("status"),
        )


def _select_history_columns(pairs: DataFrame) -> DataFrame:
    return pairs.select(*_PAIR_DETAIL_COLUMNS, *METRICS, "status")


def _select_incoming_columns(pairs: DataFrame) -> DataFrame:
    return pairs.select(*_PAIR_DETAIL_COLUMNS, "is_new", *METRICS, "status")


def _merged(pair_sides: DataFrame) -> DataFrame:
    is_new = F.when(F.col("highlight"), F.col("is_new")).alias("is_new")
    return pair_sides.select(
        *_PAIR_DETAIL_COLUMNS, *METRICS, "status", is_new, "highlight"
    )
