"""Association rules over BOMs with one pair as the antecedent and one pair as the consequent.

With N baskets, of which n(...) contain the given items, a rule from A to B has support n(A, B) / N,
confidence n(A, B) / n(A) and lift confidence / (n(B) / N). Scores are not rounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.functions.aggregates import total
from bomlens.operators.baskets import (
    CandidateItems,
    find_candidate_items,
    count_baskets,
    get_item_columns,
    min_count_for_share,
    sample_baskets,
    encode_items,
)
from bomlens.operators.connected import symmetrize_edges
from bomlens.operators.cooccurrence import count_cooccurrences
from bomlens.operators.implication import (
    summarize_baskets,
    distinct_members,
    implied_couples,
    find_recurring_items,
)
from bomlens.operators.joins import join_in_pieces, lookup
from bomlens.schemas import PAIR_KEYS
from bomlens.settings import HISTORY_RULE_THRESHOLDS, RARITY_THRESHOLD, RuleThresholds
from bomlens.workspace import materialize

ANTECEDENT_COLUMNS = ("if_component", "if_material")
CONSEQUENT_COLUMNS = ("then_component", "then_material")
RULE_SCORES = ("support", "confidence", "lift")


class PairRules:
    """One-to-one association rules that meet the thresholds, between items identified by `item_cols`.

    Only pairwise co-occurrences are counted, avoiding the exponential cost of mining all frequent itemsets.
    Items that occur in exactly the same baskets (`twins`) are counted once, and only qualifying rules are
    expanded to the individual items.
    """

    def __init__(
        self,
        lines: DataFrame,
        thresholds: RuleThresholds = HISTORY_RULE_THRESHOLDS,
        item_cols: Sequence[str] = PAIR_KEYS,
    ) -> None:
        self.limits = thresholds
        self.common = find_candidate_items(
            lines, thresholds.min_support, item_cols
        ).with_twins_merged()
        self._couples = _find_confident_cooccurrences(
            self.common, thresholds.min_confidence
        )

    def rows(self) -> DataFrame:
        """Return all rules, with the item columns prefixed by `if_` and `then_`."""
        items = self.common.items.select(
            "item_id", "twins", F.struct(*get_item_columns(self.common.items))
        )
        decoded = self._couples
        for join_key, side in (("item_a", "if"), ("item_b", "then")):
            side_items = items.toDF(join_key, f"{side}_twins", f"{side}_item")
            decoded = join_in_pieces(
                decoded, side_items, [join_key], f"{side}_twins", by=f"{side}_item"
            )
        nontrivial_rules = decoded.filter(F.col("if_item") != F.col("then_item"))
        return _score_rules(
            nontrivial_rules, self.common.baskets, self.limits.min_confidence
        )

    def count(self) -> DataFrame:
        """Return a single row with the rule `count`, without generating the rules."""
        is_self_pair = (F.col("item_a") == F.col("item_b")).cast("int")
        return self._couples.agg(
            total(F.col("if_twins") * (F.col("then_twins") - is_self_pair)).alias(
                "count"
            )
        )


def mine_pair_rules(
    lines: DataFrame,
    thresholds: RuleThresholds = HISTORY_RULE_THRESHOLDS,
    item_cols: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Return the one-to-one association rules that meet the thresholds. See `PairRules`."""
    return PairRules(lines, thresholds, item_cols).rows()


def mine_rare_pair_rules(
    lines: DataFrame,
    threshold: float = RARITY_THRESHOLD,
    min_baskets: int = 3,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Return the rules that meet `min_confidence` between items that each have support below `threshold`."""
    basket_items = distinct_members(lines)
    summaries = materialize(summarize_baskets(basket_items), "baskets")
    num_baskets = count_baskets(summaries)
    rare_items = find_recurring_items(
        basket_items,
        min_baskets,
        max_baskets=min_count_for_share(threshold, num_baskets) - 1,
    )
    cooccurrences = decode_cooccurrences(
        implied_couples(
            basket_items, rare_items, min_baskets, min_confidence, summaries=summaries
        ),
        rare_items,
    )
    return _score_rules(cooccurrences, num_baskets, min_confidence).drop("support")


def mine_sampled_pair_rules(
    lines: DataFrame,
    thresholds: RuleThresholds = HISTORY_RULE_THRESHOLDS,
    support_error: float = 0.01,
    failure_prob: float = 1e-7,
) -> DataFrame:
    """Approximate `mine_pair_rules` from a sample of whole baskets. The sample size doesn't grow with the history.

    By Hoeffding's inequality, each support estimate is within `support_error` of its true value except with
    probability `failure_prob`. A history smaller than the required sample size is used in full.
    """
    sample_size = math.log(2 / failure_prob) / (2 * support_error**2)
    sampled_rules = PairRules(
        sample_baskets(lines, sample_size / max(count_baskets(lines), 1)), thresholds
    )
    return sampled_rules.rows().select(
        *ANTECEDENT_COLUMNS,
        *CONSEQUENT_COLUMNS,
        F.col("support").alias("est_support"),
        F.col("confidence").alias("est_confidence"),
        F.lit(sampled_rules.common.baskets).cast("long").alias("sample_baskets"),
    )


def to_short_form(rules: DataFrame, *extra_consequent_cols: str) -> DataFrame:
    """Project rules to the format used by purchasing: the antecedent component and the consequent material.

    The two come from different pairs, so distinct rules can produce identical rows. These are not deduplicated.
    """
    consequent_cols = [
        F.col(f"then_{name}").alias(name)
        for name in ("material", *extra_consequent_cols)
    ]
    return rules.select(
        F.col("if_component").alias("component"), *consequent_cols, *RULE_SCORES
    )


def split_item_counts(
    cooccurrences: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `count_cooccurrences` output into co-occurrences of distinct items, and items with `item_baskets`."""
    materialized = materialize(cooccurrences, "together")
    is_distinct_pair = F.col("item_a") != F.col("item_b")
    item_counts = (
        materialized.filter(~is_distinct_pair)
        .select("item_a", "basket_count")
        .toDF("item_id", "item_baskets")
    )
    return materialized.filter(is_distinct_pair), items.join(item_counts, "item_id")


def decode_cooccurrences(cooccurrences: DataFrame, items: DataFrame) -> DataFrame:
    """Return each co-occurrence in both directions, decoded to `if_item` and `then_item` with their basket counts."""
    item_lookup = items.select(
        "item_id", F.struct(*get_item_columns(items)), "item_baskets"
    )
    with_antecedents = lookup(
        symmetrize_edges(cooccurrences),
        item_lookup.toDF("item_a", "if_item", "if_baskets"),
        ["item_a"],
    )
    return lookup(
        with_antecedents,
        item_lookup.toDF("item_b", "then_item", "then_baskets"),
        ["item_b"],
    )


def _find_confident_cooccurrences(
    candidates: CandidateItems, min_confidence: float
) -> DataFrame:
    """Return frequent item ID pairs in each direction that meets `min_confidence`.

    A self-pair represents the rules among the equivalent items merged under that ID.
    """
    cooccurrences = count_cooccurrences(
        encode_items(candidates.members, candidates.items), candidates.count_ids()
    )
    frequent = materialize(
        cooccurrences.filter(F.col("basket_count") >= candidates.min_baskets),
        "together",
    )
    is_self_pair = F.col("item_a") == F.col("item_b")
    group_sizes = candidates.items.select(
        F.col("item_id").alias("item_a"), "twins"
    ).distinct()
    item_counts = (
        frequent.filter(is_self_pair)
        .join(group_sizes, "item_a")
        .select("item_a", "basket_count", "twins")
    )
    directed_pairs = symmetrize_edges(frequent.filter(~is_self_pair)).unionByName(
        frequent.filter(is_self_pair)
    )
    directed_pairs = lookup(
        directed_pairs, item_counts.toDF("item_a", "if_baskets", "if_twins"), ["item_a"]
    )
    confident_pairs = directed_pairs.filter(
        F.col("basket_count") / F.col("if_baskets") >= min_confidence
    )
    return lookup(
        confident_pairs,
        item_counts.toDF("item_b", "then_baskets", "then_twins"),
        ["item_b"],
    )


def _score_rules(
    cooccurrences: DataFrame, num_baskets: int, min_confidence: float
) -> DataFrame:
    item_fields = cooccurrences.schema["if_item"].dataType.names
    confidence = F.col("basket_count") / F.col("if_baskets")
    return cooccurrences.filter(confidence >= min_confidence).select(
        *[
            F.col(f"{side}_item")[field].alias(f"{side}_{field}")
            for side in ("if", "then")
            for field in item_fields
        ],
        "basket_count",
        (F.col("basket_count") / num_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("then_baskets") / num_baskets)).alias("lift"),
    )
