"""Co-occurrence analysis of pairs: rare combinations and kits of pairs that are used together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.functions.labels import is_incoming, round_metric
from bomlens.operators.baskets import find_candidate_items, encode_items
from bomlens.operators.connected import symmetrize_edges, find_connected_components
from bomlens.operators.cooccurrence import count_cooccurrences
from bomlens.operators.implication import (
    distinct_members,
    implied_couples,
    find_recurring_items,
)
from bomlens.operators.joins import flag_matching, lookup
from bomlens.operators.rules import decode_cooccurrences, split_item_counts
from bomlens.schemas import PAIR_KEYS
from bomlens.settings import RARITY_THRESHOLD
from bomlens.workspace import materialize

# Exceeds the maximum error from rounding support to five decimal places.
_ROUNDING_MARGIN = 1e-5


def rare_combinations(
    lines: DataFrame, threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Find combinations of two frequent pairs that rarely co-occur; `is_new` flags those absent from the history."""
    candidates = find_candidate_items(lines, threshold - _ROUNDING_MARGIN)
    total_files = candidates.baskets
    items = candidates.items
    members = materialize(
        encode_items(lines, items).select("source_file", "source_type", "item_id"),
        "members",
    )
    item_count = items.count()
    history_cooccurrences = count_cooccurrences(
        members.filter(~is_incoming()), item_count
    ).drop("basket_count")
    cooccurrences = flag_matching(
        count_cooccurrences(members, item_count), history_cooccurrences, "in_history"
    )

    shared_files = F.col("basket_count")
    files_a = F.col("if_baskets")
    files_b = F.col("then_baskets")
    support = round_metric(shared_files / total_files)
    both_frequent = round_metric(F.least(files_a, files_b) / total_files) >= threshold
    lift = shared_files * float(total_files) / (files_a.cast("double") * files_b)
    decoded = decode_cooccurrences(*split_item_counts(cooccurrences, items)).filter(
        F.col("if_item") < F.col("then_item")
    )
    return decoded.filter(both_frequent & (support < threshold)).select(
        *[F.col("if_item")[key].alias(f"{key}_a") for key in PAIR_KEYS],
        *[F.col("then_item")[key].alias(f"{key}_b") for key in PAIR_KEYS],
        shared_files.alias("shared_files"),
        support.alias("support"),
        lift.alias("lift"),
        (~F.col("in_history")).alias("is_new"),
    )


def item_kits(
    lines: DataFrame, min_baskets: int = 3, min_confidence: float = 0.8
) -> DataFrame:
    """Find kits: connected components of pairs that imply each other. Each kit is named after its minimum pair."""
    members = distinct_members(lines)
    items = find_recurring_items(members, min_baskets)
    edges = materialize(
        implied_couples(members, items, min_baskets, min_confidence, mutual=True),
        "links",
    )
    degrees = (
        symmetrize_edges(edges)
        .groupBy(F.col("item_a").alias("item_id"))
        .agg(F.count("*").alias("links"))
    )
    kit_items = materialize(
        find_connected_components(edges)
        .join(degrees, "item_id")
        .join(items, "item_id"),
        "kit-items",
    )
    kits = kit_items.groupBy("group_id").agg(
        F.min(F.struct(*PAIR_KEYS)).alias("kit"), F.count("*").alias("kit_size")
    )
    kit_columns = [F.col("kit")[key].alias(f"kit_{key}") for key in PAIR_KEYS]
    return lookup(kit_items, kits, ["group_id"]).select(
        *PAIR_KEYS, *kit_columns, "kit_size", "links"
    )
