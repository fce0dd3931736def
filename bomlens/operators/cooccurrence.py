"""Count pairwise co-occurrences of frequent items across baskets.

Given a binary incidence matrix X with baskets as rows and items as columns, the counts are X'X.
Each task computes the product for its own baskets and emits partial counts per item pair, so baskets
are never exploded into one row per pair. Items are hashed into tiles, which bounds task memory
regardless of the number of items or the size of any basket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.operators.groups import repartition_evenly
from bomlens.operators.joins import lookup
from bomlens.schemas import LONG, schema_of
from bomlens.tasks import Batches, map_batches

TILE_ITEMS = 1024

_BASKET_BATCH_SIZE = 4096
_COUNTS_SCHEMA = schema_of(item_a=LONG, item_b=LONG, basket_count=LONG)


def count_cooccurrences(
    members: DataFrame, item_count: int, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return the `basket_count` of each co-occurring item pair, where `item_a` <= `item_b`.

    `members` must have `source_file` and `item_id` and may contain duplicates. `item_count` is its number
    of distinct items. Diagonal entries (`item_a` == `item_b`) hold the item's own basket count.
    """
    num_tiles = max(1, math.ceil(item_count / tile_size))
    tile = F.pmod(F.xxhash64("item_id"), F.lit(num_tiles)).alias("tile")
    basket_tiles = members.groupBy("source_file", tile).agg(
        F.collect_set("item_id").alias("items")
    )
    if num_tiles == 1:
        blocks = basket_tiles.select(
            "tile",
            F.col("tile").alias("other_tile"),
            "items",
            F.col("items").alias("others"),
        )
    else:
        other_tiles = basket_tiles.withColumnsRenamed(
            {"tile": "other_tile", "items": "others"}
        )
        tile_pairs = lookup(basket_tiles, other_tiles, ["source_file"]).filter(
            F.col("tile") <= F.col("other_tile")
        )
        blocks = repartition_evenly(
            tile_pairs, "source_file", "tile", "other_tile"
        ).drop("source_file")
        blocks = blocks.sortWithinPartitions("tile", "other_tile")
    partial_counts = map_batches(blocks, _multiply_blocks, _COUNTS_SCHEMA)
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("basket_count").alias("basket_count")
    )


def _multiply_blocks(batches: Batches) -> Batches:
    for batch in batches:
        tile_pairs = np.column_stack(
            [batch.column("tile").to_numpy(), batch.column("other_tile").to_numpy()]
        )
        for block in np.unique(tile_pairs, axis=0):
            baskets = batch.filter((tile_pairs == block).all(axis=1))
            for start in range(0, baskets.num_rows, _BASKET_BATCH_SIZE):
                yield _multiply_block(
                    baskets.slice(start, _BASKET_BATCH_SIZE),
                    same_tile=block[0] == block[1],
                )


def _multiply_block(baskets: pa.RecordBatch, same_tile: bool) -> pa.RecordBatch:
    left_ids, left = _build_incidence_matrix(baskets.column("items"))
    right_ids, right = (
        (left_ids, left)
        if same_tile
        else _build_incidence_matrix(baskets.column("others"))
    )
    product = left.T @ right
    row_idx, col_idx = np.nonzero(np.triu(product) if same_tile else product)
    ids_a = left_ids[row_idx]
    ids_b = right_ids[col_idx]
    columns = [
        np.minimum(ids_a, ids_b),
        np.maximum(ids_a, ids_b),
        product[row_idx, col_idx].astype(np.int64),
    ]
    return pa.record_batch(columns, names=_COUNTS_SCHEMA.names)


def _build_incidence_matrix(baskets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    item_ids, col_idx = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
    row_idx = np.repeat(
        np.arange(len(baskets)), pc.list_value_length(baskets).to_numpy()
    )
    matrix = np.zeros((len(baskets), len(item_ids)), dtype=np.float32)
    matrix[row_idx, col_idx] = 1
    return item_ids, matrix
