"""Classify pairs and lines as new, rare or critical, and select the first line for each pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.functions.labels import CRITICAL, SAFE, classify_status
from bomlens.operators.joins import drop_matching, flag_matching
from bomlens.operators.metrics import FileCounts, score_pairs
from bomlens.operators.uses import with_descriptions
from bomlens.schemas import LOAD_ORDER, PAIR_KEYS
from bomlens.settings import RARITY_THRESHOLD


def distinct_pairs(lines: DataFrame) -> DataFrame:
    """Return the distinct (component, material) pairs in `lines`."""
    return lines.select(*PAIR_KEYS).distinct()


def find_novel_lines(delivery: DataFrame, history: DataFrame) -> DataFrame:
    """Return the delivery lines whose pair does not appear in the history, keeping duplicates."""
    return drop_matching(delivery, distinct_pairs(history))


def flag_new_pairs(df: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Add `is_new`, true when the row's pair is not in `known_pairs`, which must be deduplicated."""
    return flag_matching(df, known_pairs, "is_new").withColumn(
        "is_new", ~F.col("is_new")
    )


def flag_critical(df: DataFrame, critical: DataFrame) -> DataFrame:
    """Add `critical_flag` to mark components listed in `critical`, which must be unique on `item_id`."""
    flagged = flag_matching(
        df, critical.select(F.col("item_id").alias("component")), "is_listed"
    )
    critical_flag = F.when(F.col("is_listed"), CRITICAL).otherwise(SAFE)
    return flagged.withColumn("critical_flag", critical_flag).drop("is_listed")


def with_status(df: DataFrame, threshold: float = RARITY_THRESHOLD) -> DataFrame:
    """Add `is_new` and `status`. The input must have `history_files` and a rounded `support` column."""
    is_new = F.col("history_files") == 0
    return df.withColumns(
        {
            "is_new": is_new,
            "status": classify_status(is_new, F.col("support"), threshold),
        }
    )


def classify_pairs(
    counts: FileCounts, threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Return history and delivery counts per pair, with `support`, `is_new` and `status`."""
    return with_status(
        counts.per(*PAIR_KEYS).withColumn("support", counts.support()), threshold
    )


def label_pairs(
    counts: FileCounts, critical: DataFrame, threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Return history and delivery counts per pair, with all metrics, `is_new`, `status` and `critical_flag`."""
    return flag_critical(with_status(score_pairs(counts), threshold), critical)


def get_first_line_per_pair(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the first row in load order for each pair, optionally also grouping by `extra_keys`.

    Uses an aggregate instead of a window so that each task shuffles only one candidate per pair,
    regardless of the pair's frequency. All columns are retained, so select only the required ones first.
    """
    keys = [*PAIR_KEYS, *extra_keys]
    value_cols = [name for name in lines.columns if name not in (*keys, *LOAD_ORDER)]
    first_line = F.min_by(F.struct(*LOAD_ORDER, *value_cols), F.struct(*LOAD_ORDER))
    return lines.groupBy(*keys).agg(first_line.alias("line")).select(*keys, "line.*")


def get_first_uses_with_descriptions(
    candidates: DataFrame, lines: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the first row per pair from `get_first_use_candidates`, with its description from `lines`.

    Almost every candidate is a first use, so descriptions are joined before deduplication. The aggregation and
    a downstream join by pair can then share one shuffle, and no task sorts an entire input split.
    """
    return get_first_line_per_pair(
        with_descriptions(candidates, lines).repartition(*PAIR_KEYS), *extra_keys
    )
