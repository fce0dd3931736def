"""Partitioning helpers for data skew: detect large groups, salt hot keys and repartition before a fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.workspace import materialize

GROUP_LIMIT_SETTING = "spark.bomlens.maxRowsPerGroup"
_DEFAULT_GROUP_LIMIT = 200_000
_TASK_ROWS = 400_000
# Rows are counted per hash bucket so that the histogram stays small regardless of key cardinality.
_HASH_BUCKETS = 1 << 15


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort or collect."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT)))


def large_groups(rows: DataFrame, *keys: str) -> DataFrame:
    """Return a materialized DataFrame of the keys whose row count exceeds `group_limit`."""
    hot_keys = (
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > group_limit(rows.sparkSession))
    )
    return materialize(hot_keys.select(*keys), "large-groups")


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count needed for each task to sort in memory. Small inputs get few partitions."""
    return max(
        min(spark.sparkContext.defaultParallelism, rows // 10_000 + 1),
        rows // _TASK_ROWS + 1,
    )


def repartition_with_salt(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Repartition by a new salted key, `piece`, so aggregations and windows that include it need no extra shuffle.

    Rows with the same key share a `piece`, except that keys above `group_limit` are salted with the hash of `by`.
    Intended for aggregations that combine few rows, where map-side aggregation would save little and would
    buffer or spill a task's entire input. An initial pass counts the rows to bound the partition size.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS))
    salt_bits = F.greatest(
        F.ceil(F.log2(F.col("count") / group_limit(spark))), F.lit(0)
    ).alias("cuts")
    histogram = rows.groupBy(bucket.alias("slot")).count().select("*", salt_bits)
    hot_buckets = F.collect_list(F.when(F.col("cuts") > 0, F.col("slot"))).alias(
        "slots"
    )
    tiers = (
        histogram.groupBy("cuts")
        .agg(F.sum("count").alias("rows"), hot_buckets)
        .collect()
    )
    num_salts = F.coalesce(
        *[
            F.when(bucket.isin(tier.slots), 1 << tier.cuts)
            for tier in tiers
            if tier.cuts
        ],
        F.lit(1),
    )
    salted = rows.withColumn(
        "piece", bucket + F.pmod(F.xxhash64(*by), num_salts) * _HASH_BUCKETS
    )
    return salted.repartition(
        estimate_num_partitions(spark, sum(tier.rows for tier in tiers)), "piece"
    )


def deduplicate_with_salt(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows and cluster them by key, which improves compression and later map-side aggregation."""
    value_cols = [name for name in rows.columns if name not in keys]
    return (
        repartition_with_salt(rows, keys, value_cols)
        .distinct()
        .sortWithinPartitions(F.xxhash64(*keys))
        .drop("piece")
    )


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows evenly before a fan-out step. `keys` should uniquely identify each row.

    Adaptive query execution sizes tasks by their input and would coalesce a small input into one task.
    Hash partitioning, unlike round-robin, keeps row placement deterministic when a task is retried.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        F.xxhash64(*keys),
    )
