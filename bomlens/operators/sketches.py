"""HyperLogLog sketches and Bloom filters for querying the history without rescanning its lines."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomlens.operators.joins import lookup
from bomlens.operators.metrics import SCORE_LEVELS, FileCounts, group_by_levels
from bomlens.schemas import PAIR_KEYS
from bomlens.workspace import materialize

# 2**14 registers give a standard error of 0.8%. Low-cardinality sketches are stored as short lists and are exact.
_HLL_BITS = 14

# Split-block Bloom filter: a pair sets two bits in each of the four words of one block. At 16 bits
# per pair, the false positive rate is about 0.13%.
_WORDS = tuple(f"word_{index}" for index in range(4))
_BITS_PER_PAIR = 16

_GROWTH_DIMENSIONS = {
    "component": ("component",),
    "material": ("material",),
    "pair": PAIR_KEYS,
    "source_file": ("source_file",),
}


def _build_hll_sketch(*columns: str) -> Column:
    """Build a HyperLogLog aggregate. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_BITS)


def sketch_files(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the source files for each pair and batch."""
    return lines.groupBy(*PAIR_KEYS, "batch_seq").agg(
        _build_hll_sketch("source_file").alias("sketch")
    )


def estimate_pair_metrics(sketches: DataFrame) -> DataFrame:
    """Estimate file counts and scores from `sketch_files` output for any batches. Each file name counts once."""
    pair_sketches = sketches.groupBy(*PAIR_KEYS).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    estimates = group_by_levels(pair_sketches, SCORE_LEVELS).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("files")
    )
    counts = FileCounts(materialize(estimates, "estimates"))
    pair_counts = counts.per(*PAIR_KEYS).withColumnRenamed("files", "est_files")
    component_counts = counts.per("component").withColumnRenamed(
        "files", "est_component_files"
    )

    def capped_ratio(total_col: str) -> Column:
        return F.least(F.col("est_files") / F.col(total_col), F.lit(1.0))

    return (
        lookup(pair_counts, component_counts, ["component"])
        .withColumn("est_total_files", counts.overall())
        .withColumn("est_support", capped_ratio("est_total_files"))
        .withColumn("est_confidence", capped_ratio("est_component_files"))
    )


def estimate_key_growth(lines: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts of components, materials, pairs and files."""
    sketches = lines.groupBy("batch_seq").agg(
        *[
            _build_hll_sketch(*columns).alias(name)
            for name, columns in _GROWTH_DIMENSIONS.items()
        ]
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("dimension").orderBy("batch_seq")
    )
    return sketches.unpivot(
        "batch_seq", list(_GROWTH_DIMENSIONS), "dimension", "sketch"
    ).select(
        "batch_seq",
        "dimension",
        F.hll_sketch_estimate("sketch").alias("est_in_batch"),
        F.hll_sketch_estimate(cumulative_sketch).alias("est_so_far"),
    )


def build_pair_bloom_filter(lines: DataFrame) -> DataFrame:
    """Build a Bloom filter of the pairs as a table with one row per block, so it can scale to any size."""
    num_pairs = lines.agg(F.approx_count_distinct(F.xxhash64(*PAIR_KEYS))).first()[0]
    num_blocks = max(1, math.ceil(num_pairs * _BITS_PER_PAIR / (64 * len(_WORDS))))
    word_aggs = [F.bit_or(f"{word}_bits").alias(word) for word in _WORDS]
    return (
        _with_bloom_bits(lines, num_blocks)
        .groupBy("block")
        .agg(*word_aggs, F.lit(num_blocks).cast("long").alias("blocks"))
    )


def filter_definitely_new(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Keep the rows whose pair is definitely absent from a stored `build_pair_bloom_filter` result.

    A few new pairs are missed because of false positives.
    """
    size_row = bloom_filter.select("blocks").first()
    probed = lookup(
        _with_bloom_bits(df, size_row.blocks if size_row else 1),
        bloom_filter,
        ["block"],
        "left",
    )
    all_bits_set = " AND ".join(
        f"({word} & {word}_bits) <=> {word}_bits" for word in _WORDS
    )
    return probed.filter(f"NOT ({all_bits_set})").select(*df.columns)


def _with_bloom_bits(df: DataFrame, num_blocks: int) -> DataFrame:
    def bit_mask_sql(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(bit_source, {6 * index}) & 63))"

    hashed = df.withColumn("pair_hash", F.xxhash64(*PAIR_KEYS)).withColumns(
        {
            "block": F.pmod("pair_hash", F.lit(num_blocks)),
            "bit_source": F.xxhash64("pair_hash"),
        }
    )
    return hashed.withColumns(
        {
            f"{word}_bits": F.expr(f"{bit_mask_sql(2 * n)} | {bit_mask_sql(2 * n + 1)}")
            for n, word in enumerate(_WORDS)
        }
    )
