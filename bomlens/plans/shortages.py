"""Evaluate warnings against the part shortages that purchasing later recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomlens.functions.keys import extract_component_code
from bomlens.operators.clean import clean_lines
from bomlens.operators.groups import estimate_num_partitions
from bomlens.operators.increments import compute_file_count_deltas, label_deliveries
from bomlens.operators.joins import drop_matching, lookup
from bomlens.operators.numbering import number_rows
from bomlens.schemas import PAIR_KEYS
from bomlens.settings import RARITY_THRESHOLD
from bomlens.workspace import materialize


def warning_backtest(
    raw_lines: DataFrame,
    outcomes: DataFrame,
    critical: DataFrame,
    threshold: float = RARITY_THRESHOLD,
) -> DataFrame:
    """Count the uses of a pair in an order that had a shortage, per delivery, status and critical flag.

    Pairs are labelled as of their delivery. The first batch of `raw_lines` is the initial history.
    """
    uses = materialize(
        clean_lines(raw_lines).select(
            "batch_seq", "file_seq", "source_file", *PAIR_KEYS
        ),
        "uses",
    )
    deltas = compute_file_count_deltas(uses, uses.limit(0))
    labels = label_deliveries(deltas, deltas.limit(0), critical, threshold)
    delivery_uses = uses.filter(
        F.col("batch_seq") > raw_lines.agg(F.min("batch_seq")).scalar()
    ).drop("source_file")
    # Pre-aggregate by batch and pair to shuffle less data in the join with the labels.
    by_pair = _with_outcomes(delivery_uses, outcomes).groupBy("batch_seq", *PAIR_KEYS)
    use_counts = by_pair.agg(
        F.count("*").alias("uses"), F.count_if("is_short").alias("short_uses")
    )
    shortages = F.col("short_uses")
    return (
        use_counts.join(labels, ["batch_seq", *PAIR_KEYS])
        .groupBy("batch_seq", "status", "critical_flag")
        .agg(F.sum("uses").alias("uses"), F.sum(shortages).alias("short_uses"))
        .withColumn("shortage_rate", shortages / F.col("uses"))
        .withColumn(
            "shortage_share",
            F.try_divide(
                shortages, F.sum(shortages).over(Window.partitionBy("batch_seq"))
            ),
        )
    )


def critical_list_candidates(
    lines: DataFrame, outcomes: DataFrame, critical: DataFrame
) -> DataFrame:
    """Find components with shortages that aren't on the critical list, ranked by their shortages in late orders."""
    orders = _with_outcomes(lines.select("file_seq", "component"), outcomes)
    counts = orders.groupBy("component").agg(
        F.count("*").alias("order_count"),
        F.count_if("is_short").alias("short_orders"),
        F.count_if(F.col("is_short") & F.col("is_late")).alias("late_orders"),
    )
    candidates = drop_matching(
        counts.filter("short_orders > 0"),
        critical.select(F.col("item_id").alias("component")),
    )
    with_rates = candidates.withColumn(
        "shortage_rate", F.col("short_orders") / F.col("order_count")
    )
    return number_rows(
        with_rates,
        [F.desc("late_orders"), F.desc("shortage_rate"), "component"],
        "candidate_rank",
    )


def _with_outcomes(uses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Deduplicate uses and join them to orders that have shortage data, adding `is_short` and the order's `is_late`.

    Parts are entered manually, so they are upper-cased before code extraction.
    A single shuffle on the order key serves both deduplication and the join. An order is at most one sheet.
    """
    part_codes = F.transform(
        F.array_compact("unavailable_parts"),
        lambda part: extract_component_code(F.upper(part)),
    )
    orders = outcomes.filter(F.col("unavailable_parts").isNotNull()).select(
        "file_seq",
        F.array_distinct(part_codes).alias("short"),
        (F.col("delivered_at") > F.col("due_at")).alias("is_late"),
    )
    distinct_uses = uses.repartition(
        estimate_num_partitions(uses.sparkSession, uses.count()), "file_seq"
    ).distinct()
    is_short = F.coalesce(F.array_contains("short", F.col("component")), F.lit(False))
    return (
        distinct_uses.join(orders, "file_seq")
        .withColumn("is_short", is_short)
        .drop("short")
    )
