"""Streaming alerts for new and critical pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.functions.labels import CRITICAL
from bomlens.operators.classify import distinct_pairs, flag_critical, flag_new_pairs
from bomlens.operators.clean import clean_lines
from bomlens.operators.joins import drop_matching
from bomlens.schemas import FLAG, PAIR_KEYS, TEXT, schema_of
from bomlens.sources.journal import Journal
from bomlens.sources.name_index import NameIndex
from bomlens.streaming.inbox import IncrementalJob
from bomlens.workspace import materialize

_ALERTS_SCHEMA = schema_of(
    source_file=TEXT, component=TEXT, material=TEXT, is_new=FLAG, critical_flag=TEXT
)


class PairAlerts(IncrementalJob):
    """Consumes a stream of raw lines and appends one row to `alerts` per file and new or critical pair.

    The history and the critical list are static. Alerts are deduplicated against the stored alerts rather
    than with streaming state: without a watermark the state would grow unbounded, and stateful
    queries run without adaptive query execution, which handles skewed pairs.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame, critical: DataFrame
    ) -> None:
        super().__init__(spark, path)
        self.alerts = Journal(spark, f"{self.path}/alerts", _ALERTS_SCHEMA)
        self._index = NameIndex(self.alerts)
        self._known = materialize(distinct_pairs(history), "known-pairs")
        self._critical = materialize(critical, "critical")

    def take_in(self, df: DataFrame, increment: str) -> None:
        file_pairs_df = clean_lines(df).select("source_file", *PAIR_KEYS).distinct()
        flagged_df = flag_critical(
            flag_new_pairs(file_pairs_df, self._known), self._critical
        )
        alerts_df = materialize(
            flagged_df.filter(F.col("is_new") | (F.col("critical_flag") == CRITICAL)),
            "due-alerts",
        )
        prior_df = self._index.rows_named(
            materialize(alerts_df.select("source_file").distinct(), "names"),
            before=increment,
        )
        self.alerts.append(
            increment, drop_matching(alerts_df, prior_df.select(*file_pairs_df.columns))
        )
        self._index.names_in(increment)
