"""Represent files as baskets of items for association rule mining."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.functions.aggregates import multiset_fingerprint
from bomlens.functions.items import ITEM_SEPARATOR, encode_item
from bomlens.operators.groups import large_groups
from bomlens.operators.joins import lookup
from bomlens.operators.text_lists import list_distinct
from bomlens.schemas import PAIR_KEYS
from bomlens.workspace import materialize

_NON_ITEM_COLUMNS = ("source_file", "item_id", "item_baskets", "usage", "twins")
# Bit offset of the approximate frequency stored in the high bits of an item id.
_FREQUENCY_SHIFT = 53


def build_baskets(lines: DataFrame) -> DataFrame:
    """Return one row per file with its line count, item count, and items serialized as `basket`."""
    tokens = lines.select(
        "source_file",
        "component",
        encode_item(*PAIR_KEYS).alias("token"),
        F.lit(1).alias("line_count"),
    )
    large_files = large_groups(lines, "source_file")
    baskets = list_distinct(
        tokens, large_files, ["token", "component"], ITEM_SEPARATOR, line_count=F.sum
    )
    return baskets.selectExpr(
        "source_file", "line_count", "entries AS item_count", "listing AS basket"
    )


def select_basket_members(
    lines: DataFrame, item_cols: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Select the source file and item key columns, keeping duplicates."""
    return lines.select("source_file", *item_cols)


def get_item_columns(df: DataFrame) -> list[str]:
    """Return the item key columns of a `select_basket_members` result or an item id table."""
    return [name for name in df.columns if name not in _NON_ITEM_COLUMNS]


def count_baskets(lines: DataFrame) -> int:
    """Count the distinct source files."""
    return lines.select("source_file").distinct().count()


def min_count_for_share(share: float, total: int) -> int:
    """Return the smallest positive count with `count / total >= share`.

    Rounding up the product can overshoot: in floating point, 0.07 * 100 is slightly above 7, yet 7 of 100 qualifies.
    """
    count = max(1, math.ceil(share * total) - 1)
    while total and count / total < share:
        count += 1
    return count


def assign_item_ids(items: DataFrame) -> DataFrame:
    """Assign each item a unique `item_id`. The result is materialized so that task retries can't change the ids."""
    return materialize(
        items.withColumn("item_id", F.monotonically_increasing_id()), "items"
    )


@dataclass(frozen=True)
class CandidateItems:
    """The materialized `members` of all `baskets`, and the `items` (with ids) that may occur in at least `min_baskets`."""

    members: DataFrame
    baskets: int
    min_baskets: int
    items: DataFrame

    def with_twins_merged(self) -> CandidateItems:
        """Merge items with the same line counts in the same files under one id, and add the group size as `twins`.

        Results for one item apply to all equivalent items. The savings are greatest with a few large baskets.
        """
        merged = self.items.groupBy("usage").agg(
            F.min("item_id").alias("item_id"), F.count("*").alias("twins")
        )
        return replace(
            self,
            items=materialize(
                lookup(self.items.drop("item_id"), merged, ["usage"]), "twins"
            ),
        )

    def count_ids(self) -> int:
        """Count the distinct item ids."""
        return self.items.select("item_id").distinct().count()


def find_candidate_items(
    lines: DataFrame, min_support: float, item_cols: Sequence[str] = PAIR_KEYS
) -> CandidateItems:
    """Find the items that occur on enough lines to be frequent. The input is read and cleaned only once.

    Counting lines misses no frequent item and avoids the large shuffle needed to count distinct files.
    There are at most lines / `min_baskets` candidates, which for a given support is a multiple
    of the mean basket size and doesn't grow with the data. Item ids increase with frequency.
    """
    members = materialize(select_basket_members(lines, item_cols), "members")
    num_baskets = count_baskets(members)
    min_baskets = min_count_for_share(min_support, num_baskets)
    frequency_bits = F.shiftleft(F.floor(16 * F.log2("count")), _FREQUENCY_SHIFT)
    items = (
        members.groupBy(*item_cols)
        .agg(
            F.count("*").alias("count"),
            multiset_fingerprint("source_file").alias("usage"),
        )
        .filter(F.col("count") >= min_baskets)
        .select(
            *item_cols,
            "usage",
            (frequency_bits + F.monotonically_increasing_id()).alias("item_id"),
        )
    )
    return CandidateItems(
        members, num_baskets, min_baskets, materialize(items, "items")
    )


def encode_items(members: DataFrame, items: DataFrame) -> DataFrame:
    """Replace the item key columns with `item_id`, dropping rows that have no match in `items`."""
    return lookup(members, items, get_item_columns(items)).drop(
        *get_item_columns(items)
    )


def sample_baskets(lines: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample a fraction of the files and return their lines. The sample depends only on file names and `seed`."""
    file_hash = F.pmod(F.xxhash64("source_file", F.lit(seed)), F.lit(1 << 52))
    return lines if fraction >= 1 else lines.filter(file_hash < fraction * (1 << 52))
