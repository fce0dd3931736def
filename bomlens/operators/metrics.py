"""Distinct file counts per pair, per component and overall, and the metrics derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from bomlens.functions.labels import is_incoming, round_metric
from bomlens.operators.groups import repartition_with_salt
from bomlens.operators.joins import lookup
from bomlens.operators.uses import line_count
from bomlens.schemas import PAIR_KEYS
from bomlens.workspace import materialize

Levels = Sequence[Sequence[str]]

# Support needs counts per pair; confidence also needs them per component.
SUPPORT_LEVELS = (PAIR_KEYS,)
SCORE_LEVELS = (PAIR_KEYS, ("component",))
METRICS = (
    "file_occurrence",
    "component_total",
    "support",
    "confidence",
    "support_confidence_sum",
)


@dataclass(frozen=True)
class FileCounts:
    """Counts at several aggregation levels in one table. Keys that a level does not group by are null."""

    table: DataFrame
    keys: Sequence[str] = PAIR_KEYS

    def per(self, *level: str) -> DataFrame:
        """Return the rows of one level. With no keys, return the grand total row, or no rows for empty input."""
        predicates = [
            f"`{key}` IS {'NOT NULL' if key in level else 'NULL'}" for key in self.keys
        ]
        level_df = self.table.filter(" AND ".join(predicates))
        return level_df.select(
            *[
                name
                for name in level_df.columns
                if name in level or name not in self.keys
            ]
        )

    def overall(self, count_col: str = "files") -> Column:
        """Return a grand total as a scalar subquery."""
        return self.per().select(count_col).scalar()

    def support(self, count_col: str = "files") -> Column:
        """Return each row's count as a rounded fraction of the grand total."""
        return round_metric(F.col(count_col) / self.overall(count_col))


def get_level_keys(levels: Levels) -> list[str]:
    """Return the distinct grouping keys of all levels, in order of appearance."""
    return list(dict.fromkeys(key for level in levels for key in level))


def group_by_levels(df: DataFrame, levels: Levels, *extra_keys: str) -> GroupedData:
    """Group by one grouping set per level plus the empty set, adding `extra_keys` to each."""
    grouping_sets = [[*level, *extra_keys] for level in (*levels, ())]
    return df.groupingSets(grouping_sets, *get_level_keys(levels), *extra_keys)


def explode_levels(df: DataFrame, levels: Levels) -> DataFrame:
    """Replicate each row per level, nulling unused keys. Unlike grouping sets, this preserves salted partitioning."""
    varying_keys = [
        key
        for key in get_level_keys(levels)
        if not all(key in level for level in levels)
    ]
    if not varying_keys:
        return df
    levels_by_key = {
        key: [index for index, level in enumerate(levels) if key in level]
        for key in varying_keys
    }
    exploded = df.withColumn("level_no", F.explode(F.lit(list(range(len(levels))))))
    masked_keys = {
        key: F.when(F.col("level_no").isin(indices), F.col(key))
        for key, indices in levels_by_key.items()
    }
    return exploded.withColumns(masked_keys).drop("level_no")


def count_files(
    lines: DataFrame,
    levels: Levels = SCORE_LEVELS,
    file: str = "source_file",
    **subsets: Column,
) -> FileCounts:
    """Count distinct `files` and their `line_count` at each level and overall, from lines or `pair_uses` rows.

    Each subset adds a count of the files that have a line meeting its condition. Keys must not be null.
    The lines are shuffled once, on the keys shared by the first two levels, with hot keys salted by file.
    Coarser levels have few rows per file, so partial aggregation shrinks them before their separate shuffle.
    """
    keys = get_level_keys(levels)
    partition_keys = [key for key in levels[0] if key in levels[:2][-1]] or levels[0]
    fine_levels = [level for level in levels if set(partition_keys) <= set(level)]
    coarse_levels = [level for level in levels if level not in fine_levels]
    weight_cols = [name for name in lines.columns if name == "line_count"]
    projected = lines.withColumns(subsets).select(*keys, file, *weight_cols, *subsets)
    file_aggs = line_count(lines), *[F.max(name).alias(name) for name in subsets]
    fine_counts = (
        explode_levels(
            repartition_with_salt(projected, partition_keys, [file]), fine_levels
        )
        .groupBy("piece", *get_level_keys(fine_levels), file)
        .agg(*file_aggs)
    )
    coarse_counts = group_by_levels(projected, coarse_levels, file).agg(*file_aggs)
    return _sum_file_flags(
        fine_counts.unionByName(coarse_counts, True).withColumn("files", F.lit(True)),
        keys,
        list(subsets),
    )


def count_files_by_side(lines: DataFrame, levels: Levels = SCORE_LEVELS) -> FileCounts:
    """Run `count_files` with `history_files` and `incoming_files`. A file name on both sides counts in both.

    A `pair_uses` table must be unfiltered: its first-occurrence flags are summed to avoid the shuffle by file.
    """
    sides = {"history_files": ~is_incoming(), "incoming_files": is_incoming()}
    if "pair_files" not in lines.columns or levels not in (
        SUPPORT_LEVELS,
        SCORE_LEVELS,
    ):
        return count_files(lines, levels, **sides)
    flags = {
        name: F.nvl2("material", f"pair_{name}", f"component_{name}")
        for name in ("files", *sides)
    }
    side_aggs = [F.max(condition).alias(name) for name, condition in sides.items()]
    file_totals = lines.groupBy("source_file").agg(
        F.lit(True).alias("files"), line_count(lines), *side_aggs
    )
    return _sum_file_flags(
        explode_levels(lines, levels).withColumns(flags).unionByName(file_totals, True),
        PAIR_KEYS,
        list(sides),
    )


def _sum_file_flags(
    flagged: DataFrame, keys: Sequence[str], subsets: Sequence[str]
) -> FileCounts:
    """Aggregate flags into file counts. `files` and each subset flag must be true once per matching key and file."""
    counts = flagged.groupBy(*keys).agg(
        F.count_if("files").alias("files"),
        F.sum("line_count").alias("line_count"),
        *[F.count_if(name).alias(name) for name in subsets],
    )
    return FileCounts(materialize(counts, "file-counts"), keys)


def score_columns(total_files: Column) -> dict[str, Column]:
    """Build support, confidence and their sum from `file_occurrence` and `component_total`, rounding last."""
    support = F.col("file_occurrence") / total_files
    confidence = F.col("file_occurrence") / F.col("component_total")
    return {
        "support": round_metric(support),
        "confidence": round_metric(confidence),
        "support_confidence_sum": round_metric(support + confidence),
    }


def score_pairs(counts: FileCounts) -> DataFrame:
    """Return one row per pair with its METRICS and any additional count columns."""
    component_col = counts.keys[0]
    pair_counts = counts.per(*counts.keys).withColumnRenamed("files", "file_occurrence")
    component_totals = counts.per(component_col).select(
        component_col, F.col("files").alias("component_total")
    )
    return lookup(pair_counts, component_totals, [component_col]).withColumns(
        score_columns(counts.overall())
    )


def pair_metrics(
    lines: DataFrame, pair: Sequence[str] = PAIR_KEYS, file: str = "source_file"
) -> DataFrame:
    """Compute each pair's support (fraction of all files) and confidence (fraction of its component's files).

    Works on any transaction table, given its `pair` and `file` columns. Rows with a null in any of them are dropped.
    """
    valid_lines = lines.dropna(subset=[*pair, file])
    return score_pairs(count_files(valid_lines, (pair, pair[:1]), file)).select(
        *pair, *METRICS
    )
