"""Update file counts incrementally, without recomputing them over the full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomlens.functions.labels import classify_status
from bomlens.operators.classify import flag_critical
from bomlens.operators.groups import repartition_with_salt
from bomlens.operators.joins import keep_matching, lookup
from bomlens.operators.metrics import (
    SCORE_LEVELS,
    FileCounts,
    explode_levels,
    score_columns,
)
from bomlens.schemas import LONG, PAIR_KEYS, TEXT, schema_of
from bomlens.workspace import materialize

# Schemas for the minimal per-line state needed to count files later, and for the file count deltas.
USES_SCHEMA = schema_of(batch_seq=LONG, source_file=TEXT, component=TEXT, material=TEXT)
COUNT_DELTAS_SCHEMA = schema_of(
    batch_seq=LONG, component=TEXT, material=TEXT, files=LONG
)


def filter_to_resent_files(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the history rows whose `source_file` also appears in `incoming`.

    The file names are materialized first so that Spark knows their size and can avoid a shuffle if they are few.
    """
    return keep_matching(
        history,
        materialize(incoming.select("source_file").distinct(), "arriving-names"),
    )


def compute_file_count_deltas(
    incoming: DataFrame, resent_history: DataFrame, file_names: DataFrame | None = None
) -> DataFrame:
    """Compute each batch's increase in the distinct `files` count per pair, per component and overall.

    Per-batch distinct counts are not additive because a file name can be resent, but these deltas are.
    `resent_history` only needs the history lines of those resent files.
    Every key in an incoming batch gets a row, with 0 if all its files were already counted. Deltas are aggregated
    within salted partitions, so the keys of a skewed component have one row per salt value.

    Input without `batch_seq` is one batch. If materialized `file_names` are given, the overall delta is read from them.
    """
    batch_cols = [name for name in incoming.columns if name == "batch_seq"]

    def union_with_history(df: DataFrame, *keys: str) -> DataFrame:
        counted = resent_history.select(
            *batch_cols, "source_file", *keys, F.lit(True).alias("was_counted")
        )
        return df.select(
            *batch_cols, "source_file", *keys, F.lit(False).alias("was_counted")
        ).unionByName(counted)

    def count_new_files(
        df: DataFrame, keys: Sequence[str], *salt_cols: str
    ) -> DataFrame:
        file_window = Window.partitionBy(*salt_cols, *keys, "source_file").orderBy(
            F.desc("was_counted"), *batch_cols
        )
        flagged = df.withColumn(
            "is_first", F.row_number().over(file_window) == 1
        ).filter(~F.col("was_counted"))
        return (
            flagged.groupBy(*salt_cols, *batch_cols, *keys)
            .agg(F.count_if("is_first").alias("files"))
            .drop(*salt_cols)
        )

    by_key = explode_levels(
        repartition_with_salt(
            union_with_history(incoming, *PAIR_KEYS), ["component"], ["source_file"]
        ),
        SCORE_LEVELS,
    )
    overall = union_with_history(
        incoming if file_names is None else file_names
    ).distinct()
    return count_new_files(by_key, PAIR_KEYS, "piece").unionByName(
        count_new_files(overall, []), True
    )


def label_deliveries(
    deltas: DataFrame, previous_deltas: DataFrame, critical: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs from `compute_file_count_deltas` with their metrics and labels as of each `batch_seq`."""
    counts = _compute_running_counts(deltas, previous_deltas)
    pairs = counts.per(*PAIR_KEYS).withColumnRenamed("files", "file_occurrence")
    components = counts.per("component").selectExpr(
        "batch_seq", "component", "files AS component_total"
    )
    totals = counts.per().selectExpr("batch_seq", "files AS all_files")
    joined = lookup(
        lookup(pairs, components, ["batch_seq", "component"]), totals, ["batch_seq"]
    )
    scored = joined.withColumns(score_columns(F.col("all_files")))
    status = classify_status(F.col("is_new"), F.col("support"), threshold)
    return flag_critical(scored.withColumn("status", status), critical)


def _compute_running_counts(
    deltas: DataFrame, previous_deltas: DataFrame
) -> FileCounts:
    """Compute cumulative file counts for the keys in each delivery. A key's window has one row per delivery."""
    running_total = F.sum("gain").over(
        Window.partitionBy(*PAIR_KEYS).orderBy(F.asc_nulls_first("batch_seq"))
    )
    counts = (
        previous_deltas.withColumn("batch_seq", F.lit(None).cast(LONG))
        .unionByName(deltas)
        .repartition(*PAIR_KEYS)
        .groupBy("batch_seq", *PAIR_KEYS)
        .agg(F.sum("files").alias("gain"))
        .withColumn("files", running_total)
        .filter(F.col("batch_seq").isNotNull())
        .select(
            "batch_seq",
            *PAIR_KEYS,
            "files",
            (F.col("files") == F.col("gain")).alias("is_new"),
        )
    )
    return FileCounts(materialize(counts, "running-counts"))
