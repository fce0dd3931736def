"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_BUCKET = 64
# Hashes don't compress, so keep only the low 16 bits to limit shuffle size.
_HASH_MASK = 0xFFFF


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`. The join keys must have the same types on both sides.

    No broadcast is forced: Spark broadcasts `lookup_df` if it is below the size threshold. Otherwise,
    adaptive query execution splits skewed partitions, but only if both sides come directly from a
    shuffle. A table just aggregated by the same keys does not, which would leave a hot key in a single
    task. Adding the key hash to the join keys forces a shuffle on each side, and lets the sort compare
    integers instead of strings.
    """
    key_hash = F.xxhash64(*keys).bitwiseAND(_HASH_MASK)
    left = df.withColumn("key_hash", key_hash)
    right = lookup_df.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def join_in_pieces(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: str, by: str
) -> DataFrame:
    """Run a salted inner join that spreads a large fan-out across all tasks, even with few distinct keys.

    Adaptive query execution sizes tasks by their input and would coalesce this work. Both sides must have the
    column named by `size`, holding the approximate row count of `right` for the key. `right` is salted into
    small buckets by the hash of column `by`, and each `left` row is replicated to every bucket of its key.
    """
    num_salts = F.ceil(F.col(size) / _ROWS_PER_BUCKET)
    join_keys = [*keys, size, "piece"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = left.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted = right.withColumn("piece", F.pmod(F.xxhash64(by), num_salts))
    return (
        replicated.repartition(num_partitions, *join_keys)
        .join(salted, join_keys)
        .drop("piece")
    )


def flag_matching(df: DataFrame, key_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` marking rows with a match in `key_df`, which must contain distinct keys."""
    joined = lookup(
        df, key_df.withColumn(flag_col, F.lit(True)), key_df.columns, "left"
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def keep_matching(df: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Return the rows with a match in all of `key_dfs`, each of which must contain distinct keys.

    This function and `drop_matching` avoid semi and anti joins because the optimizer pushes them below
    the key cleaning step, which would evaluate the cleaning expressions three times.
    """
    matched = df
    for key_df in key_dfs:
        matched = lookup(matched, key_df, key_df.columns)
    return matched.select(*df.columns)


def drop_matching(df: DataFrame, key_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `key_df`, which must contain distinct keys."""
    return (
        flag_matching(df, key_df, "has_match")
        .filter(~F.col("has_match"))
        .select(*df.columns)
    )
