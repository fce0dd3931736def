"""Filters that prune lines to the most frequent components, materials, files and pairs before mining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.operators.joins import keep_matching
from bomlens.operators.uses import line_count
from bomlens.schemas import PAIR_KEYS
from bomlens.workspace import materialize

DIMENSIONS = (*PAIR_KEYS, "source_file")
PERCENTILES = (50, 75, 90, 95, 99)


def count_value_frequencies(
    df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute `line_count` per `dimension` and `key_value`, weighting rows by their `line_count` if present."""
    weight_cols = [name for name in df.columns if name == "line_count"]
    unpivoted = df.unpivot(weight_cols, list(dimensions), "dimension", "key_value")
    return unpivoted.groupBy("dimension", "key_value").agg(line_count(df))


def find_top_quantile_values(
    frequencies: DataFrame, quantile: float = 0.9
) -> DataFrame:
    """Return the values whose line count is at least `cut`, the exact interpolated quantile of their dimension.

    The exact percentile buffers one entry per distinct count, and n lines yield fewer than sqrt(2n)
    distinct counts. The broadcast table has one row per dimension.
    """
    thresholds = frequencies.groupBy("dimension").agg(
        F.percentile("line_count", quantile).alias("cut")
    )
    return frequencies.join(F.broadcast(thresholds), "dimension").filter(
        F.col("line_count") >= F.col("cut")
    )


def estimate_cuts(
    frequencies: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return each dimension's cardinality and approximate line count percentiles, with a rank error of 0.01%."""
    thresholds = F.percentile_approx(
        "line_count", [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    summaries = frequencies.groupBy("dimension").agg(
        F.count("*").alias("value_count"), thresholds.alias("est_cut")
    )
    percentile_rows = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "est_cut")
    )
    exploded = summaries.select("dimension", "value_count", percentile_rows)
    return exploded.select("dimension", "percent", "value_count", "est_cut")


def filter_by_top_values(lines: DataFrame, top_values: DataFrame) -> DataFrame:
    """Keep the lines whose file, material and component all appear in the `find_top_quantile_values` result.

    The file filter is the most selective, so it is materialized separately: if Spark knows it is small,
    the join needs no shuffle.
    """
    top_files, *top_keys = [
        top_values.filter(F.col("dimension") == dimension).select(
            F.col("key_value").alias(dimension)
        )
        for dimension in reversed(DIMENSIONS)
    ]
    return keep_matching(lines, materialize(top_files, "busy-files"), *top_keys)


def top_files(lines: DataFrame, num_files: int) -> DataFrame:
    """Keep the lines of the top `num_files` files by line count, breaking ties by ascending file name."""
    ranked_files = (
        lines.groupBy("source_file")
        .agg(line_count(lines))
        .orderBy(F.desc("line_count"), "source_file")
    )
    return keep_matching(lines, ranked_files.limit(num_files).select("source_file"))


def find_frequent_items(lines: DataFrame, min_ratio: float) -> DataFrame:
    """Return the pairs whose line count is at least `min_ratio` times the number of files."""
    total_files = lines.agg(F.count_distinct("source_file")).scalar()
    return (
        lines.groupBy(*PAIR_KEYS)
        .agg(line_count(lines))
        .filter(F.col("line_count") >= min_ratio * total_files)
        .select(*PAIR_KEYS)
    )
