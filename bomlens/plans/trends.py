"""Trends across deliveries and sensitivity to the rarity threshold and merge policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomlens.functions.aggregates import total
from bomlens.functions.labels import is_incoming, round_metric
from bomlens.operators.classify import classify_pairs
from bomlens.operators.joins import keep_matching, lookup
from bomlens.operators.metrics import SUPPORT_LEVELS, count_files_by_side
from bomlens.schemas import PAIR_KEYS
from bomlens.settings import RARITY_THRESHOLD
from bomlens.workspace import materialize

CANDIDATE_THRESHOLDS = (0.0001, 0.001, 0.005, 0.01, 0.035, 0.07, 0.1)


def status_shift(lines: DataFrame, threshold: float = RARITY_THRESHOLD) -> DataFrame:
    """Return each known pair's support before and after the delivery, and whether it crosses the threshold."""
    counts = count_files_by_side(lines, SUPPORT_LEVELS)
    was_rare = F.col("support_before") < threshold
    is_rare = F.col("support_after") < threshold
    shift = (
        F.when(was_rare == is_rare, "none")
        .when(is_rare, "became_rare")
        .otherwise("became_common")
    )
    return (
        counts.per(*PAIR_KEYS)
        .filter(F.col("history_files") > 0)
        .select(
            *PAIR_KEYS,
            F.col("history_files").alias("files_before"),
            F.col("files").alias("files_after"),
            counts.support("history_files").alias("support_before"),
            counts.support().alias("support_after"),
        )
        .withColumn("shift", shift)
    )


def threshold_sweep(
    lines: DataFrame, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """For each threshold, count the known pairs that are rare and the incoming pairs, lines and files affected.

    Pair, line and file counts are pre-aggregated by rounded support, which has at most 100,001
    distinct values. Each file is counted at the minimum support of its lines.
    """
    known_pairs = classify_pairs(count_files_by_side(lines, SUPPORT_LEVELS)).filter(
        ~F.col("is_new")
    )
    in_delivery = F.col("incoming_files") > 0
    incoming = lookup(
        lines.filter(is_incoming()),
        known_pairs.filter(in_delivery).select(*PAIR_KEYS, "support"),
        PAIR_KEYS,
    )

    pair_counts = known_pairs.groupBy("support").agg(
        F.count("*").alias("rare_pairs"),
        F.count_if(in_delivery).alias("incoming_pairs"),
    )
    line_counts = incoming.groupBy("support").agg(F.count("*").alias("incoming_lines"))
    min_support_by_file = incoming.groupBy("source_file").agg(
        F.min("support").alias("support")
    )
    file_counts = min_support_by_file.groupBy("support").agg(
        F.count("*").alias("incoming_files")
    )
    counts_by_support = pair_counts.unionByName(line_counts, True).unionByName(
        file_counts, True
    )

    def summarize_threshold(step: int, threshold: float) -> Column:
        sums = [
            total(F.when(F.col("support") < threshold, F.col(name))).alias(name)
            for name in (
                "rare_pairs",
                "incoming_pairs",
                "incoming_lines",
                "incoming_files",
            )
        ]
        return F.struct(
            F.lit(step).alias("step"), F.lit(float(threshold)).alias("threshold"), *sums
        )

    summaries = F.array(
        *[
            summarize_threshold(step, threshold)
            for step, threshold in enumerate(thresholds, start=1)
        ]
    )
    return counts_by_support.agg(summaries.alias("loads")).select(F.inline("loads"))


def delivery_novelty_trend(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the files, pairs, components and materials first seen in each batch, with running totals.

    In both windows, each partition holds at most one row per batch.
    """
    keys = [*PAIR_KEYS, "source_file"]
    kinds = {
        "files": ["source_file"],
        "pairs": PAIR_KEYS,
        "components": ["component"],
        "materials": ["material"],
    }
    kind = (
        F.when(F.col("source_file").isNotNull(), "files")
        .when(F.col("material").isNull(), "components")
        .when(F.col("component").isNull(), "materials")
        .otherwise("pairs")
    )
    counts_by_kind = (
        lines.groupingSets(
            [["batch_seq", *columns] for columns in kinds.values()], "batch_seq", *keys
        )
        .agg(F.count("*").alias("lines"))
        .withColumn(
            "is_first",
            F.col("batch_seq") == F.min("batch_seq").over(Window.partitionBy(*keys)),
        )
        .groupBy("batch_seq", kind.alias("kind"))
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("present"),
            F.count_if("is_first").alias("new"),
        )
        .withColumn(
            "total", F.sum("new").over(Window.partitionBy("kind").orderBy("batch_seq"))
        )
    )

    def pivot_metric(kind_name: str, metric: str) -> Column:
        return F.max(F.when(F.col("kind") == kind_name, F.col(metric)))

    with_dates = counts_by_kind.join(deliveries, "batch_seq", "left")
    return with_dates.groupBy(
        "batch_seq", F.col("received_at").cast("date").alias("received_on")
    ).agg(
        pivot_metric("files", "lines").alias("line_count"),
        *[pivot_metric(name, "present").alias(name) for name in ("files", "pairs")],
        *[pivot_metric(name, "new").alias(f"new_{name}") for name in kinds],
        *[
            pivot_metric(name, "total").alias(f"total_{name}")
            for name in ("files", "pairs")
        ],
    )


def pair_lifecycle(lines: DataFrame) -> DataFrame:
    """Return each pair's first and last batch, its longest gap, and the number of batches since it last appeared.

    Gaps are measured in non-empty batches, even if `batch_seq` is not contiguous. The batch array
    and each pair's window partition hold at most one entry per batch.
    """
    batches = (
        lines.select("batch_seq")
        .distinct()
        .agg(F.sort_array(F.collect_list("batch_seq")))
        .scalar()
    )
    position = F.col("place")
    return (
        lines.select(*PAIR_KEYS, "batch_seq")
        .distinct()
        .withColumn("batches", batches)
        .withColumn("place", F.array_position("batches", F.col("batch_seq")))
        .withColumn("later", F.size("batches") - position)
        .withColumn(
            "gap",
            position
            - F.lag(position).over(Window.partitionBy(*PAIR_KEYS).orderBy(position))
            - 1,
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("batch_seq").alias("first_batch"),
            F.max("batch_seq").alias("last_batch"),
            F.count("*").alias("batches_seen"),
            F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
            F.min("later").alias("idle_batches"),
        )
    )


def absorb_policy_gap(
    lines: DataFrame, threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Compare each pair's support in the full history with a "lean" history that only merges in new pairs.

    No replay is needed: the lean history holds exactly the lines of each pair's first batch.
    """
    uses = materialize(
        lines.groupBy(*PAIR_KEYS, "source_file").agg(
            F.min("batch_seq").alias("batch_seq")
        ),
        "uses",
    )
    pairs = (
        uses.groupBy(*PAIR_KEYS, "batch_seq")
        .count()
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("batch_seq").alias("batch_seq"),
            F.sum("count").alias("full_files"),
            F.min_by("count", "batch_seq").alias("lean_files"),
        )
    )
    pairs = materialize(pairs, "first-batches")

    def compute_support(count_column: str, history: DataFrame) -> Column:
        return round_metric(
            F.col(count_column) / history.agg(F.count_distinct("source_file")).scalar()
        )

    lean_uses = keep_matching(uses, pairs.select(*PAIR_KEYS, "batch_seq"))
    supports = pairs.drop("batch_seq").withColumns(
        {
            "full_support": compute_support("full_files", uses),
            "lean_support": compute_support("lean_files", lean_uses),
        }
    )
    label_differs = (F.col("full_support") < threshold) != (
        F.col("lean_support") < threshold
    )
    return supports.withColumn("label_differs", label_differs)
