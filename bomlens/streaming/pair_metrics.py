"""Pair metrics maintained incrementally over a stream of BOM lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.functions.labels import classify_rarity
from bomlens.operators.clean import clean_lines
from bomlens.operators.increments import compute_file_count_deltas
from bomlens.operators.metrics import METRICS, FileCounts, score_pairs
from bomlens.schemas import LONG, PAIR_KEYS, TEXT, schema_of
from bomlens.settings import RARITY_THRESHOLD
from bomlens.sources.journal import Journal
from bomlens.sources.name_index import NameIndex
from bomlens.streaming.inbox import IncrementalJob
from bomlens.workspace import materialize

# The metrics span all batches, so neither table has a batch column.
_USES_SCHEMA = schema_of(source_file=TEXT, component=TEXT, material=TEXT)
_DELTAS_SCHEMA = schema_of(component=TEXT, material=TEXT, files=LONG)


class RunningPairMetrics(IncrementalJob):
    """Maintains pair metrics over a stream of raw lines, regardless of arrival order or batching.

    Lines may arrive arbitrarily late, so state can never be evicted. It is stored in Parquet rather
    than in the executors' state store, and each increment appends only its count deltas. An increment
    reads prior uses once, and only from the journal parts that contain one of its file names.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._uses = Journal(spark, f"{self.path}/uses", _USES_SCHEMA)
        self._gains = Journal(spark, f"{self.path}/counts", _DELTAS_SCHEMA)
        self._index = NameIndex(self._uses)

    def take_in(self, df: DataFrame, increment_id: str) -> None:
        incoming_uses = self._uses.append(
            increment_id, clean_lines(df).select(*_USES_SCHEMA.names).distinct()
        )
        file_names = self._index.names_in(increment_id)
        prior_uses = self._index.rows_named(file_names, before=increment_id)
        # Computing the deltas takes several passes, so materialize to avoid rescanning the earlier parts.
        if prior_uses.inputFiles():
            prior_uses = materialize(prior_uses, "recurring-uses")
        self._gains.append(
            increment_id,
            compute_file_count_deltas(incoming_uses, prior_uses, file_names),
        )

    def metrics(self, threshold: float = RARITY_THRESHOLD) -> DataFrame:
        """Return the current metrics. Ratios are computed on read because every new file changes all of them."""
        totals = (
            self._gains.read().groupBy(*PAIR_KEYS).agg(F.sum("files").alias("files"))
        )
        scores = score_pairs(FileCounts(materialize(totals, "file-counts")))
        return scores.select(
            *PAIR_KEYS,
            *METRICS,
            classify_rarity(F.col("support"), threshold).alias("status"),
        )
