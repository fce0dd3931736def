"""Tests for the mining operators against brute-force itemset counts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from bomlens.operators import itemsets, rules
from bomlens.operators.connected import find_connected_components
from bomlens.operators.cooccurrence import count_cooccurrences
from bomlens.operators.prune import (
    top_files,
    find_top_quantile_values,
    count_value_frequencies,
)
from bomlens.plans.combinations import item_kits
from bomlens.queries.dataset import Dataset
from bomlens.schemas import LONG, TEXT, schema_of
from bomlens.settings import STATUS_RULE_THRESHOLDS, RuleThresholds
from bomlens.workspace import materialize
from tests.brute_force import to_multiset, count_itemsets
from tests.builders import make_basket_rows, make_df, make_clean_lines

FOUR_BASKETS = ["ABC", "AB", "AC", "B"]


def make_basket_lines(spark, baskets):
    return materialize(make_clean_lines(spark, make_basket_rows(baskets)), "test-lines")


def make_random_baskets(seed: int, count: int) -> list[list[str]]:
    """Generate baskets of widely varying sizes from small modules, randomly dropping some items."""
    rng = random.Random(seed)
    modules = [
        [f"I{module}.{part}" for part in range(rng.randrange(1, 4))]
        for module in range(40)
    ]
    weights = [1 / (rank + 2) for rank in range(40)]
    samples = [
        rng.choices(modules, weights, k=rng.choice([1, 2, 3, 6, 20]))
        for _ in range(count)
    ]
    return [
        ["BASE"] + [item for module in sample for item in module if rng.random() < 0.9]
        for sample in samples
    ]


def get_components(items) -> tuple[str, ...]:
    return tuple(item.component for item in items)


def assert_closed_itemsets_correct(lines) -> int:
    """Check mined closed itemsets against basket intersections and return how many are frequent."""
    baskets = defaultdict(set)
    for source_file, *item in lines.select(
        "source_file", "component", "material"
    ).collect():
        baskets[source_file].add(tuple(item))
    closed = set()
    for basket in map(frozenset, baskets.values()):
        closed |= {basket, *(basket & other for other in closed)}
    counts = {
        items: sum(items <= basket for basket in baskets.values())
        for items in closed
        if items
    }
    frequent = {
        items: count for items, count in counts.items() if count / len(baskets) >= 0.07
    }
    actual = itemsets.closed_itemsets(lines, 0.07).collect()
    assert to_multiset(
        (frozenset(map(tuple, row["items"])), row.basket_count, row.is_maximal)
        for row in actual
    ) == to_multiset(
        (items, count, not any(items < other for other in frequent))
        for items, count in frequent.items()
    )
    return len(actual)


def test_pair_rules_match_hand_computed_scores(spark):
    actual = rules.mine_pair_rules(
        make_basket_lines(spark, FOUR_BASKETS), RuleThresholds(0.5, 0.5)
    )
    assert to_multiset(
        actual.select("if_component", "then_component", *rules.RULE_SCORES)
    ) == to_multiset(
        [
            ("A", "B", 0.5, 2 / 3, 8 / 9),
            ("B", "A", 0.5, 2 / 3, 8 / 9),
            ("A", "C", 0.5, 2 / 3, 4 / 3),
            ("C", "A", 0.5, 1.0, 4 / 3),
        ]
    )


@pytest.mark.parametrize("count", [1, 2, 6, 7, 120])
def test_pair_rules_match_brute_force_across_basket_counts(spark, count):
    baskets = make_random_baskets(6, count)
    thresholds = RuleThresholds(0.2, 0.6)
    counts = count_itemsets(baskets, 2)
    expected = [
        (
            antecedent,
            consequent,
            pair_count,
            pair_count / counts[antecedent,] / (counts[consequent,] / count),
        )
        for itemset, pair_count in counts.items()
        if len(itemset) == 2 and pair_count / count >= 0.2
        for antecedent, consequent in (itemset, itemset[::-1])
        if pair_count / counts[antecedent,] >= 0.6
    ]
    lines = make_basket_lines(spark, baskets)
    actual = rules.mine_pair_rules(lines, thresholds).select(
        "if_component", "then_component", "basket_count", "lift"
    )
    assert to_multiset(actual) == to_multiset(expected)
    assert rules.PairRules(lines, thresholds).count().first()[0] == len(expected) > 0


def test_rules_allow_multi_item_consequents(spark):
    frequent = materialize(
        itemsets.mine_frequent_itemsets(make_basket_lines(spark, FOUR_BASKETS), 0.25),
        "test-itemsets",
    )
    mined_rules = itemsets.association_rules(frequent).collect()
    actual = [
        (get_components(rule.antecedent), get_components(rule.consequent))
        for rule in mined_rules
    ]
    assert (frequent.count(), len(actual)) == (7, 9)
    assert (("C",), ("A", "B")) in actual


def test_support_thresholds_are_exact(spark):
    assert (
        itemsets.mine_frequent_itemsets(
            make_basket_lines(spark, ["AB"] * 7 + ["C"] * 87 + ["D"] * 6), 0.07
        ).count()
        == 4
    )
    lines = make_basket_lines(spark, ["AB"] * 21 + ["CD"] * 22 + ["E"] * 157)
    assert to_multiset(
        rules.mine_pair_rules(lines, STATUS_RULE_THRESHOLDS).select("if_component")
    ) == {("C",): 1, ("D",): 1}


def test_frequent_and_closed_itemsets_on_dense_baskets(spark, as_if_large):
    rng = random.Random(1)
    baskets = [
        [item for item in "ABCDEFGH" if rng.random() < 0.55] + [f"U{n}"]
        for n in range(150)
    ]
    expected = {
        itemset: n
        for itemset, n in count_itemsets(baskets, 9).items()
        if n / 150 >= 0.1
    }
    actual = itemsets.mine_frequent_itemsets(
        make_basket_lines(spark, baskets), 0.1
    ).collect()
    assert to_multiset(
        (get_components(row["items"]), row.basket_count) for row in actual
    ) == to_multiset(expected.items())
    assert_closed_itemsets_correct(make_basket_lines(spark, baskets[:40]))


@pytest.mark.parametrize("copies", [1, 10])
def test_closed_itemsets_when_one_large_basket_meets_min_support(spark, copies):
    large_basket = [f"I{n}" for n in range(47)]
    assert (
        assert_closed_itemsets_correct(
            make_basket_lines(
                spark, [large_basket, "A", "B"] * copies + [large_basket[1:] + ["A"]]
            )
        )
        >= 4
    )


def test_closed_itemsets_on_fourteen_history_files(spark, small_dir):
    history = Dataset(spark, small_dir).basket_lines()[0]
    first_files = (
        history.select("source_file").distinct().orderBy("source_file").limit(14)
    )
    assert (
        assert_closed_itemsets_correct(history.join(first_files, "source_file")) == 45
    )


@pytest.mark.parametrize("tile_items", [1000, 9])
def test_cooccurrence_counts_are_independent_of_tile_size(spark, configure, tile_items):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(2)
    baskets = [
        rng.choices(range(-5, 2**40, 2**35), k=rng.choice([1, 3, 40]))
        for _ in range(130)
    ]
    rows = [(f"F{i}", item) for i, basket in enumerate(baskets) for item in basket]
    basket_items = make_df(spark, rows, schema_of(source_file=TEXT, item_id=LONG))
    expected = [
        (itemset[0], itemset[-1], count)
        for itemset, count in count_itemsets(baskets, 2).items()
    ]
    assert to_multiset(
        count_cooccurrences(basket_items, 33, tile_items)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("seed", "min_baskets", "min_confidence"), [(1, 3, 0.8), (2, 1, 0.5), (3, 2, 1.0)]
)
def test_probing_small_baskets_finds_all_rare_rules(
    spark, seed, min_baskets, min_confidence
):
    baskets = make_random_baskets(seed, 105) + make_random_baskets(seed, 5) * 3
    counts = count_itemsets(baskets, 2)
    expected = [
        (antecedent, consequent, pair_count)
        for itemset, pair_count in counts.items()
        if len(itemset) == 2
        and pair_count >= min_baskets
        and all(counts[item,] / 120 < 0.6 for item in itemset)
        for antecedent, consequent in (itemset, itemset[::-1])
        if pair_count / counts[antecedent,] >= min_confidence
    ]
    actual = rules.mine_rare_pair_rules(
        make_basket_lines(spark, baskets), 0.6, min_baskets, min_confidence
    )
    assert expected
    assert to_multiset(
        actual.select("if_component", "then_component", "basket_count")
    ) == to_multiset(expected)


def test_large_baskets_are_counted_without_enumerating_their_pairs(spark):
    """Two baskets of 30,000 items contain 900 million pairs, of which 15,000 also co-occur elsewhere."""
    all_items = [f"I{i}" for i in range(30_000)]
    baskets = [all_items, all_items, *zip(all_items[::2], all_items[1::2])]
    assert to_multiset(
        rules.mine_rare_pair_rules(make_basket_lines(spark, baskets)).select(
            "basket_count"
        )
    ) == {(3,): 30_000}


def test_kits_include_transitively_linked_items(spark):
    """Each item shares nine of its ten baskets with the next, so the first and last never co-occur."""
    baskets = [
        [f"I{item:02d}" for item in range(12) if item <= i < item + 10]
        for i in range(21)
    ]
    kits = item_kits(
        make_basket_lines(spark, [*baskets, "XY", "XY", "XYZ"]), min_confidence=0.9
    )
    actual = to_multiset(kits.select("kit_component", "kit_size", "links"))
    assert actual == {("I00", 12, 1): 2, ("I00", 12, 2): 10, ("X", 2, 1): 2}


def test_path_and_star_graphs_each_form_one_connected_component(spark):
    edges = [(n, n + 1) for n in range(400)] + [(-1, -n) for n in range(2, 300)]
    vertices = find_connected_components(
        make_df(spark, edges, schema_of(item_a=LONG, item_b=LONG))
    ).collect()
    assert sorted(
        to_multiset((row.group_id, row.item_id < 0) for row in vertices).values()
    ) == [299, 401]
    assert len({row.group_id for row in vertices}) == 2


def test_top_quantile_includes_all_ties(spark):
    frequencies = count_value_frequencies(
        make_basket_lines(spark, ["AB", "CD", "EF"]), ["component"]
    )
    assert find_top_quantile_values(frequencies).count() == 6


def test_top_files_break_ties_by_ascending_name(spark):
    lines = make_basket_lines(spark, ["A"] * 2 + ["AB"] * 8 + ["AA", "ABC"])
    assert to_multiset(top_files(lines, 2).select("source_file")) == {
        ("F11",): 3,
        ("F10",): 2,
    }
