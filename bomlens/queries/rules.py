"""Queries for frequent itemsets, association rules and pre-mining pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.functions.items import format_itemset
from bomlens.jobs.upkeep import StoredItemsets
from bomlens.operators import baskets, itemsets, prune, rules
from bomlens.operators.classify import classify_pairs
from bomlens.operators.metrics import SUPPORT_LEVELS, count_files_by_side
from bomlens.operators.uses import pair_uses
from bomlens.plans import audits, combinations
from bomlens.plans.mining import MiningRun
from bomlens.plans.rule_checks import RuleCheck
from bomlens.queries.dataset import Dataset
from bomlens.schemas import PAIR_KEYS
from bomlens.settings import STRONG_RULE_THRESHOLDS, MiningSettings
from bomlens.workspace import materialize, new_app_temp_path

_ALL_FILES_SETTINGS = MiningSettings(max_files=None)


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket of distinct pairs per historical file."""
    return baskets.build_baskets(_load_history(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all itemsets of pairs that occur in at least 7% of the historical BOMs."""
    return _with_itemset_text(
        itemsets.mine_frequent_itemsets(_load_history(spark, data_dir))
    )


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine closed frequent itemsets (no superset has the same support) and flag the maximal ones."""
    return _with_itemset_text(itemsets.closed_itemsets(_load_history(spark, data_dir)))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all association rules from the history, with antecedents and consequents of any size."""
    rules_df = itemsets.association_rules(
        materialize(
            itemsets.mine_frequent_itemsets(_load_history(spark, data_dir)), "itemsets"
        )
    )
    return rules_df.withColumns(
        {
            col_name: format_itemset(col_name)
            for col_name in ("antecedent", "consequent")
        }
    )


def refresh_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the historical frequent itemsets, refresh them with the delivery, and report additions and removals."""
    itemset_store = StoredItemsets(spark, new_app_temp_path(spark, "itemsets"))
    changes = itemset_store.refresh(
        "delivery", *Dataset(spark, data_dir).basket_lines()
    )
    return changes.select(
        format_itemset("items").alias("itemset"),
        "count_before",
        "count_after",
        "change",
    )


def pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine one-to-one rules from the full history, with the component and material of both pairs."""
    return rules.mine_pair_rules(_load_history(spark, data_dir))


def short_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history's rules in the short form used by purchasing: component implies material."""
    return rules.to_short_form(pair_rules(spark, data_dir))


def sampled_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate one-to-one rules from a random sample of whole BOMs."""
    return rules.mine_sampled_pair_rules(_load_history(spark, data_dir))


def rare_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare pairs that almost always co-occur, so one rare purchase predicts another."""
    return rules.mine_rare_pair_rules(_load_history(spark, data_dir))


def item_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kits of pairs that imply each other and can be purchased and reviewed together."""
    return combinations.item_kits(_load_history(spark, data_dir))


def rare_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that are individually common but have rarely or never co-occurred before."""
    return combinations.rare_combinations(Dataset(spark, data_dir).lines())


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming BOMs that contain a strong rule's antecedent but not its consequent."""
    history, delivery = Dataset(spark, data_dir).basket_lines()
    return RuleCheck(
        rules.mine_pair_rules(history, STRONG_RULE_THRESHOLDS), delivery
    ).violations()


def rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which historical rules still hold in the delivery."""
    history, delivery = Dataset(spark, data_dir).basket_lines()
    return RuleCheck(rules.mine_pair_rules(history), delivery).drift()


def top_quantile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top decile of components, materials and files by line count."""
    frequencies = prune.count_value_frequencies(Dataset(spark, data_dir).lines())
    return prune.find_top_quantile_values(materialize(frequencies, "frequencies"))


def prune_for_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter lines to high-frequency components, materials, files and pairs, and add each line's status."""
    lines = Dataset(spark, data_dir).lines()
    pruned = _build_mining_run(lines, _ALL_FILES_SETTINGS).pruned_lines(lines)
    return pruned.select("file_seq", "row_seq", "source_file", *PAIR_KEYS, "status")


def status_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from the two largest pruned BOMs, with the status of each consequent."""
    return _build_mining_run(
        Dataset(spark, data_dir).lines(), MiningSettings()
    ).rules_report()


def status_rules_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from all pruned BOMs, with both pairs and their statuses."""
    return _build_mining_run(
        Dataset(spark, data_dir).lines(), _ALL_FILES_SETTINGS
    ).rules.rows()


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data loaded and retained at each stage of the mining run."""
    dataset = Dataset(spark, data_dir)
    return _build_mining_run(dataset.lines(), MiningSettings()).summary(
        dataset.critical()
    )


def decode_item_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pairs are corrupted by a round trip through text tokens."""
    counts = count_files_by_side(Dataset(spark, data_dir).lines(), SUPPORT_LEVELS)
    return audits.decode_item_tokens(classify_pairs(counts))


def _build_mining_run(lines: DataFrame, settings: MiningSettings) -> MiningRun:
    """Build a mining run that counts every line but skips first-line tracking, which mining doesn't report."""
    return MiningRun(pair_uses(lines, may_lead=False), settings)


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).basket_lines()[0]


def _with_itemset_text(df: DataFrame) -> DataFrame:
    return df.select(
        format_itemset("items").alias("itemset"),
        F.size("items").alias("item_count"),
        "*",
    ).drop("items")
