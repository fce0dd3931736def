"""Mine high-confidence association rules between pairs of items, including rare items.

Without a minimum support, millions of items qualify and a full self-join of baskets is infeasible.
Candidates are pruned by confidence instead, using the prefix filter from set similarity joins (Chaudhuri,
Ganti and Kaushik, 2006): if B is absent from at most m of A's baskets, it appears in at least k of any
m + k of them. Only A's smallest baskets are probed for candidates, and the few found are then verified
against all baskets. Identical baskets are deduplicated and weighted by their count. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomlens.functions.aggregates import set_fingerprint, total
from bomlens.operators.baskets import (
    select_basket_members,
    get_item_columns,
    assign_item_ids,
    encode_items,
)
from bomlens.operators.groups import deduplicate_with_salt
from bomlens.operators.joins import join_in_pieces, lookup
from bomlens.schemas import PAIR_KEYS
from bomlens.workspace import materialize

# Baskets are stratified by size, in bins that grow by a factor of sqrt(2), then by hash within each bin.
_STRATA_PER_SIZE = 4
_STRATA_PER_DOUBLING = 2 * _STRATA_PER_SIZE
# When counting candidates, an item gets one salt bucket for roughly this many of its baskets.
_BASKETS_PER_BUCKET = 10_000
# An item is a hot key if it has over 1 / _COMMON_ITEMS of all member rows, so there are fewer hot keys than this.
_COMMON_ITEMS = 1 << 16


def distinct_members(lines: DataFrame) -> DataFrame:
    """Deduplicate and materialize `select_basket_members`. The functions below expect this as `members`."""
    return materialize(
        deduplicate_with_salt(select_basket_members(lines), PAIR_KEYS), "members"
    )


def summarize_baskets(members: DataFrame) -> DataFrame:
    """Return one row per file with its item count (`size`) and the fingerprint of its items (`content`)."""
    fingerprint = set_fingerprint(*get_item_columns(members))
    return members.groupBy("source_file").agg(
        F.count("*").alias("size"), fingerprint.alias("content")
    )


def find_recurring_items(
    members: DataFrame, min_baskets: int, max_baskets: int | None = None
) -> DataFrame:
    """Return the items whose basket count (`item_baskets`) is within the inclusive bounds, with IDs assigned."""
    item_counts = members.groupBy(*get_item_columns(members)).agg(
        F.count("*").alias("item_baskets")
    )
    recurring = item_counts.filter(F.col("item_baskets") >= min_baskets)
    return assign_item_ids(
        recurring
        if max_baskets is None
        else recurring.filter(F.col("item_baskets") <= max_baskets)
    )


def implied_couples(
    members: DataFrame,
    items: DataFrame,
    min_baskets: int,
    min_confidence: float,
    mutual: bool = False,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Return pairs of items from `find_recurring_items` where the less frequent, `item_a`, implies `item_b`.

    A pair's `basket_count` must reach `min_baskets` and its confidence must reach `min_confidence`, in both
    directions if `mutual` is set. If the more frequent item implies the less frequent one, the reverse
    also holds, so no rule is missed in either direction.

    Pass the materialized output of `summarize_baskets` as `summaries` to avoid an extra scan of `members`.
    """
    strata = _stratify_baskets(
        summarize_baskets(members) if summaries is None else summaries
    )
    skew_threshold = (
        strata.agg(total(F.col("size") * F.col("copies"))).first()[0] // _COMMON_ITEMS
    )
    encoded = lookup(
        _encode_items_with_skew(members, items, skew_threshold), strata, ["source_file"]
    )
    encoded = encoded.select(
        "basket_id", "size", "item_id", "item_baskets", "stratum", "copies"
    )
    encoded = materialize(encoded, "numbered-members")
    members_a = encoded.toDF(
        "basket_id", "size", "item_a", "baskets_a", "stratum", "copies"
    )
    members_b = encoded.drop("stratum", "copies").toDF(
        "basket_id", "size", "item_b", "baskets_b"
    )
    candidate_cols = ["item_a", "item_b", "baskets_a"]

    is_candidate = (F.col("baskets_a") < F.col("baskets_b")) | (
        (F.col("baskets_a") == F.col("baskets_b")) & (F.col("item_a") < F.col("item_b"))
    )
    if mutual:
        is_candidate &= F.col("baskets_a") / F.col("baskets_b") >= min_confidence
    # Few pairs repeat within a task, so skip map-side aggregation. Shuffling by salted `item_a` compresses far better.
    salt = F.pmod(
        F.xxhash64("item_b"), F.ceil(F.col("baskets_a") / _BASKETS_PER_BUCKET)
    )
    probes = _select_probe_baskets(
        members_a, min_baskets, min_confidence, skew_threshold
    )
    candidates = (
        join_in_pieces(probes, members_b, ["basket_id"], "size", by="item_b")
        .filter(is_candidate)
        .select(
            "item_a", "baskets_a", "hits_needed", "copies", salt.alias("lot"), "item_b"
        )
        .repartition("item_a", "lot")
        .groupBy(*candidate_cols, "lot", "hits_needed")
        .agg(F.sum("copies").alias("hits"))
        .filter(F.col("hits") >= F.col("hits_needed"))
        .select(*candidate_cols)
    )

    to_verify = join_in_pieces(
        candidates,
        members_a.drop("size", "stratum"),
        ["item_a"],
        "baskets_a",
        by="basket_id",
    )
    cooccurrences = to_verify.join(members_b.drop("size"), ["basket_id", "item_b"])
    confidence = F.col("basket_count") / F.col("baskets_b" if mutual else "baskets_a")
    return (
        cooccurrences.groupBy(*candidate_cols, "baskets_b")
        .agg(F.sum("copies").alias("basket_count"))
        .filter((F.col("basket_count") >= min_baskets) & (confidence >= min_confidence))
        .select("item_a", "item_b", "basket_count")
    )


def _encode_items_with_skew(
    members: DataFrame, items: DataFrame, skew_threshold: int
) -> DataFrame:
    """Apply `encode_items`, broadcasting the few items in over `skew_threshold` baskets so their rows skip the shuffle."""
    is_hot = F.col("item_baskets") > skew_threshold
    hot_items = F.broadcast(items.filter(is_hot))
    remaining_members = members.join(hot_items, get_item_columns(items), "left_anti")
    return encode_items(members, hot_items).unionByName(
        encode_items(remaining_members, items.filter(~is_hot))
    )


def _stratify_baskets(summaries: DataFrame) -> DataFrame:
    """Return one file per distinct basket with its `size`, `copies`, `basket_id` and a size-ordered `stratum`."""
    grouped = summaries.groupBy("content", "size")
    baskets = grouped.agg(
        F.min("source_file").alias("source_file"), F.count("*").alias("copies")
    )
    stratum = F.floor(2 * F.log2("size")) * _STRATA_PER_SIZE + F.pmod(
        F.xxhash64("content"), F.lit(_STRATA_PER_SIZE)
    )
    basket_id = F.monotonically_increasing_id().alias("basket_id")
    return materialize(
        baskets.select(
            "source_file", "size", "copies", basket_id, stratum.alias("stratum")
        ),
        "strata",
    )


def _select_probe_baskets(
    members: DataFrame, min_baskets: int, min_confidence: float, skew_threshold: int
) -> DataFrame:
    """Select each item's smallest baskets, with the number of them a candidate must appear in (`hits_needed`).

    Baskets are selected by whole strata, so each window spans at most a few hundred rows regardless of
    the item's frequency. Probes beyond the required prefix prune false positives and are limited to
    baskets up to about four times as large. Probe plans for the few items in more than `skew_threshold`
    baskets are broadcast, so their unselected baskets are never shuffled.
    """
    num_baskets = F.col("baskets_a")
    max_misses = num_baskets - F.greatest(
        F.lit(min_baskets), F.ceil(num_baskets * (min_confidence - 1e-9))
    )
    stratum_window = Window.partitionBy("item_a").orderBy("stratum")
    preceding_count = F.col("so_far") - F.col("count")
    last_required_stratum = F.max(
        F.when(preceding_count <= max_misses, F.col("stratum"))
    ).over(stratum_window)
    plans = (
        members.groupBy("item_a", "baskets_a", "stratum")
        .agg(F.sum("copies").alias("count"))
        .withColumn("so_far", F.sum("count").over(stratum_window))
        .filter(preceding_count < max_misses + 2 + F.floor(num_baskets / 20))
        .withColumn(
            "affordable",
            F.col("stratum") <= last_required_stratum + 2 * _STRATA_PER_DOUBLING,
        )
        .filter("affordable")
        .groupBy("item_a", "baskets_a")
        .agg(
            F.max("stratum").alias("last_stratum"),
            F.max(F.col("so_far") - max_misses).alias("hits_needed"),
        )
    )
    plans = materialize(plans, "probe-plans")
    is_hot = num_baskets > skew_threshold
    hot_members = members.filter(is_hot).join(
        F.broadcast(plans.filter(is_hot).drop("baskets_a")), "item_a"
    )
    remaining_members = lookup(
        members.filter(~is_hot), plans.filter(~is_hot).drop("baskets_a"), ["item_a"]
    )
    probes = hot_members.unionByName(remaining_members).filter(
        F.col("stratum") <= F.col("last_stratum")
    )
    return probes.select(
        "basket_id", "size", "item_a", "baskets_a", "copies", "hits_needed"
    )
