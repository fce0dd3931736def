"""Sorted string aggregation, such as listing all the files that use a pair in one cell."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.operators.groups import estimate_num_partitions
from bomlens.operators.joins import flag_matching, keep_matching

# A cell is limited to 2 GiB, so this many ranges keep the partial lists small for any possible result.
_NUM_RANGES = 64


def list_distinct(
    df: DataFrame,
    skewed_keys: DataFrame,
    entry_cols: Sequence[str],
    separator: str,
    most_rows: int | None = None,
    **reducers: Callable[[str], Column],
) -> DataFrame:
    """Return each group's count of distinct `entries` and their `listing`, concatenated in code point order.

    Only the first of `entry_cols` is output; the rest distinguish entries with equal text. Each of `reducers`,
    such as `sum` or `min`, is applied to the column of the same name and then to its own partial results.

    `skewed_keys` is a materialized table whose columns are the grouping keys and whose rows are the groups
    too large to aggregate in one task. These are split into value ranges that are sorted and concatenated
    separately, so the final aggregation only concatenates a few partial lists.

    The input is counted to choose the number of partitions, unless `most_rows` provides an upper bound.
    """
    keys = skewed_keys.columns
    text_col = entry_cols[0]
    extra_aggs = [reducer(name).alias(name) for name, reducer in reducers.items()]
    collected = (
        F.collect_set(text_col)
        if len(entry_cols) == 1
        else F.collect_set(F.struct(*entry_cols))[text_col]
    )
    list_aggs = F.size(collected).cast("long").alias("entries"), _join_texts(
        F.sort_array(collected), separator
    )
    # Repartition first: map-side aggregation would sort and spill each task's entire input.
    num_partitions = estimate_num_partitions(
        df.sparkSession, df.count() if most_rows is None else most_rows
    )
    if skewed_keys.isEmpty():
        return (
            df.repartition(num_partitions, *keys)
            .groupBy(*keys)
            .agg(*list_aggs, *extra_aggs)
        )

    bounds = _sample_range_bounds(keep_matching(df, skewed_keys).select(text_col))
    range_no = F.when(F.col("is_large"), _range_index(F.col(text_col), bounds))
    bucketed = flag_matching(df, skewed_keys, "is_large").withColumn(
        "range_no", range_no
    )
    partial_lists = (
        bucketed.repartition(num_partitions, *keys, "range_no")
        .groupBy(*keys, "range_no")
        .agg(*list_aggs, *extra_aggs)
    )
    sorted_listings = F.sort_array(F.collect_list(F.struct("range_no", "listing")))[
        "listing"
    ]
    return partial_lists.groupBy(*keys).agg(
        F.sum("entries").alias("entries"),
        _join_texts(sorted_listings, separator),
        *extra_aggs,
    )


def _join_texts(texts: Column, separator: str) -> Column:
    return F.array_join(texts, separator).alias("listing")


def _sample_range_bounds(values: DataFrame) -> list[str]:
    """Sample distinct values by hash to use as range bounds. They affect range balance, never the result."""
    sampled = (
        values.distinct().orderBy(F.xxhash64(*values.columns)).limit(_NUM_RANGES - 1)
    )
    return sorted(row[0] for row in sampled.collect())


def _range_index(value: Column, bounds: Sequence[str], offset: int = 0) -> Column:
    """Build a binary search expression that counts the bounds less than or equal to the value."""
    if not bounds:
        return F.lit(offset)
    middle = len(bounds) // 2
    left = _range_index(value, bounds[:middle], offset)
    right = _range_index(value, bounds[middle + 1 :], offset + middle + 1)
    return F.when(value < bounds[middle], left).otherwise(right)
