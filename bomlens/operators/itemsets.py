"""Mine frequent itemsets of any size from BOMs, and generate association rules from them.

An itemset is a sorted array of (component, material) structs. Itemsets are extended iteratively by joining each
to the baskets that contain it and counting their other items. Tasks pre-aggregate and emit only partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from bomlens.operators.baskets import (
    CandidateItems,
    find_candidate_items,
    get_item_columns,
    encode_items,
)
from bomlens.operators.connected import symmetrize_edges
from bomlens.operators.cooccurrence import count_cooccurrences
from bomlens.operators.groups import repartition_evenly
from bomlens.operators.joins import keep_matching, lookup
from bomlens.schemas import DOUBLE, LONG, PAIR_KEYS, TEXT, schema_of
from bomlens.settings import HISTORY_RULE_THRESHOLDS
from bomlens.tasks import run_concurrently
from bomlens.workspace import materialize

ITEMS_TYPE = ArrayType(schema_of(component=TEXT, material=TEXT))
ITEMSETS_SCHEMA = schema_of(items=ITEMS_TYPE, basket_count=LONG, support=DOUBLE)

_SPLITS_PER_ROW = 1024


def mine_frequent_itemsets(
    lines: DataFrame, min_support: float = HISTORY_RULE_THRESHOLDS.min_support
) -> DataFrame:
    """Return all itemsets with support of at least `min_support`, with the columns of ITEMSETS_SCHEMA.

    A frequent k-itemset has 2^k - 1 frequent subsets. Use `closed_itemsets` if that output is too large.
    """
    candidates = find_candidate_items(lines, min_support)
    baskets, cooccurrences = _count_baskets_and_cooccurrences(candidates)
    results = [
        cooccurrences.select(
            F.array_distinct(F.array("item_a", "item_b")).alias("items"), "basket_count"
        )
    ]
    frontier = results[0].filter(F.size("items") == 2)
    while not frontier.isEmpty():
        extensions = _find_frequent_extensions(
            baskets,
            frontier,
            candidates.min_baskets,
            F.col("item_id") > F.element_at("items", -1),
        )
        frontier = extensions.select(
            F.array_append("items", F.col("item_id")).alias("items"), "basket_count"
        )
        results.append(frontier := materialize(frontier, "itemsets"))
    return _decode_itemsets(results, candidates)


def closed_itemsets(
    lines: DataFrame, min_support: float = HISTORY_RULE_THRESHOLDS.min_support
) -> DataFrame:
    """Return frequent itemsets with no superset of equal support. `is_maximal` marks those with no frequent superset.

    Non-closed itemsets are not enumerated. Each seed (a closed itemset plus one later item) is expanded directly
    to its closure: the items common to all its baskets. A closure is kept only if it adds no item that precedes
    the seed's new item, so each is generated exactly once (prefix-preserving closure extension; Uno et al., 2004).
    """
    candidates = find_candidate_items(lines, min_support).with_twins_merged()
    baskets, cooccurrences = _count_baskets_and_cooccurrences(candidates)
    item_pairs = symmetrize_edges(cooccurrences).distinct()
    extensions = item_pairs.selectExpr(
        "array(item_a) AS items", "item_a AS added", "item_b AS item_id", "basket_count"
    )
    results = []
    while True:
        closures = materialize(_compute_closures(extensions), "itemsets")
        results.append(
            closures.select(
                "items", "basket_count", (F.size("further") == 0).alias("is_maximal")
            )
        )
        next_items = F.filter("further", lambda item: item > F.col("added"))
        frontier = closures.select("items", F.explode(next_items).alias("added"))
        if frontier.isEmpty():
            return _decode_itemsets(results, candidates)
        seeds = frontier.withColumn(
            "items", F.sort_array(F.array_append("items", F.col("added")))
        )
        extensions = _find_frequent_extensions(
            baskets, materialize(seeds, "seeds"), candidates.min_baskets, F.lit(True)
        )


def association_rules(
    itemsets: DataFrame, min_confidence: float = HISTORY_RULE_THRESHOLDS.min_confidence
) -> DataFrame:
    """Generate all association rules that meet `min_confidence` from the materialized frequent `itemsets`.

    Unlike MLlib's rules, these include multi-item consequents. Antecedent/consequent splits are enumerated
    as bitmasks, and the splits of a large itemset are distributed across tasks in ranges.
    """

    def select_by_mask(bit: int) -> Column:
        return F.filter(
            "items", lambda _, position: F.bit_get("split", position) == bit
        )

    max_mask = F.expr("shiftleft(1L, size(items)) - 2")
    range_starts = F.explode(F.sequence(F.lit(1), max_mask, F.lit(_SPLITS_PER_ROW)))
    splits = (
        repartition_evenly(
            itemsets.filter(F.size("items") > 1).withColumn("first", range_starts),
            "items",
            "first",
        )
        .withColumn(
            "split",
            F.explode(
                F.sequence(
                    "first", F.least(F.col("first") + _SPLITS_PER_ROW - 1, max_mask)
                )
            ),
        )
        .select(
            select_by_mask(1).alias("antecedent"),
            select_by_mask(0).alias("consequent"),
            "basket_count",
            "support",
        )
    )
    antecedents = itemsets.select("items", "basket_count").toDF(
        "antecedent", "if_baskets"
    )
    consequents = itemsets.select("items", "support").toDF("consequent", "then_support")
    confident_rules = (
        lookup(splits, antecedents, ["antecedent"])
        .withColumn("confidence", F.col("basket_count") / F.col("if_baskets"))
        .filter(F.col("confidence") >= min_confidence)
    )
    lift = F.col("confidence") / F.col("then_support")
    return lookup(confident_rules, consequents, ["consequent"]).select(
        "antecedent",
        "consequent",
        "basket_count",
        "support",
        "confidence",
        lift.alias("lift"),
    )


def match_itemsets_to_baskets(
    lines: DataFrame, itemsets: DataFrame, *basket_keys: str
) -> DataFrame:
    """Join each row of the materialized `itemsets` to every basket that contains all its `items`.

    Baskets are built by grouping `lines` by `basket_keys`. Only items that occur in at least one
    itemset are collected, so the full size of a basket does not matter.
    """
    relevant_lines = keep_matching(lines, itemsets.select(F.inline("items")).distinct())
    baskets = relevant_lines.groupBy(*basket_keys).agg(
        F.collect_set(F.struct(*PAIR_KEYS)).alias("basket")
    )
    return _join_contained_itemsets(
        repartition_evenly(baskets, *basket_keys), itemsets
    ).select(*basket_keys, *itemsets.columns)


def _count_baskets_and_cooccurrences(candidates: CandidateItems) -> list[DataFrame]:
    """Return each distinct `basket` of item IDs with its `copies`, and the frequent rows of `count_cooccurrences`."""
    encoded = encode_items(candidates.members, candidates.items)
    per_file = encoded.groupBy("source_file").agg(
        F.sort_array(F.collect_set("item_id")).alias("basket")
    )
    baskets = per_file.groupBy("basket").agg(F.count("*").alias("copies"))
    cooccurrences = count_cooccurrences(encoded, candidates.count_ids()).filter(
        F.col("basket_count") >= candidates.min_baskets
    )
    jobs = (lambda: materialize(baskets, "baskets")), (
        lambda: materialize(cooccurrences, "together")
    )
    return run_concurrently(baskets.sparkSession, *jobs)


def _join_contained_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join each `basket` to the itemsets it contains, using each itemset's first item as the join key.

    IDs increase with frequency, so the first item of an encoded itemset is its rarest. A cheap check on the
    second item filters out most non-matching baskets before the full containment check.
    """
    exploded = baskets.withColumn("anchor", F.explode("basket"))
    joined = lookup(
        exploded, itemsets.withColumn("anchor", F.col("items")[0]), ["anchor"]
    )
    has_second_item = F.array_contains(
        "basket", F.coalesce(F.get("items", 1), F.col("anchor"))
    )
    return joined.filter(
        has_second_item
        & (F.size(F.array_intersect("basket", "items")) == F.size("items"))
    )


def _find_frequent_extensions(
    baskets: DataFrame, itemsets: DataFrame, min_baskets: int, item_filter: Column
) -> DataFrame:
    """Return each frequent extension of an itemset by an `item_id` matching `item_filter`, with its `basket_count`."""
    itemsets = itemsets.drop("basket_count")
    extensions = (
        _join_contained_itemsets(repartition_evenly(baskets, "basket"), itemsets)
        .withColumn("item_id", F.explode("basket"))
        .filter(item_filter)
    )
    counts = extensions.groupBy(*itemsets.columns, "item_id").agg(
        F.sum("copies").alias("basket_count")
    )
    return counts.filter(F.col("basket_count") >= min_baskets)


def _compute_closures(extensions: DataFrame) -> DataFrame:
    """Compute the seeds' prefix-preserving closures (`items`) and their remaining frequent extensions (`further`)."""
    per_seed = extensions.groupBy("items", "added").agg(
        F.max("basket_count").alias("basket_count"),
        F.collect_list(F.struct("item_id", "basket_count")).alias("beside"),
    )
    closure_items = F.filter(
        "beside", lambda item: item["basket_count"] == F.col("basket_count")
    )
    closures = per_seed.withColumn("closure", F.sort_array(closure_items["item_id"]))
    preserves_prefix = F.forall(
        F.array_except("closure", "items"), lambda item: item > F.col("added")
    )
    remaining = F.array_except("beside.item_id", "closure").alias("further")
    return closures.filter(preserves_prefix).select(
        F.col("closure").alias("items"), "added", "basket_count", remaining
    )


def _decode_itemsets(
    itemset_dfs: Sequence[DataFrame], candidates: CandidateItems
) -> DataFrame:
    """Union the itemsets, map the IDs in `items` back to the original items, and add `support`."""
    itemsets = reduce(DataFrame.unionByName, itemset_dfs).withColumnRenamed(
        "items", "ids"
    )
    return (
        lookup(
            itemsets.withColumn("item_id", F.explode("ids")),
            candidates.items,
            ["item_id"],
        )
        .groupBy(*itemsets.columns)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*get_item_columns(candidates.items)))
            ).alias("items")
        )
        .select(
            "items",
            "basket_count",
            (F.col("basket_count") / candidates.baskets).alias("support"),
            *itemsets.columns[2:],
        )
    )
