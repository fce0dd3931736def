"""Suggest component-material pairs that a BOM may be missing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.operators.itemsets import (
    ITEMS_TYPE,
    association_rules,
    match_itemsets_to_baskets,
    mine_frequent_itemsets,
)
from bomlens.operators.joins import drop_matching, keep_matching
from bomlens.schemas import DOUBLE, PAIR_KEYS, TEXT, schema_of
from bomlens.settings import HISTORY_RULE_THRESHOLDS, RuleThresholds
from bomlens.sources.tables import read_table
from bomlens.workspace import materialize

_RULES_SCHEMA = schema_of(
    items=ITEMS_TYPE, component=TEXT, material=TEXT, confidence=DOUBLE
)


@dataclass(frozen=True)
class RuleModel:
    """Association rules with any number of pairs as the antecedent (`items`) and one pair as the consequent."""

    rules: DataFrame

    @classmethod
    def fit(
        cls, history: DataFrame, thresholds: RuleThresholds = HISTORY_RULE_THRESHOLDS
    ) -> RuleModel:
        """Mine association rules from cleaned historical lines."""
        itemsets = materialize(
            mine_frequent_itemsets(history, thresholds.min_support), "itemsets"
        )
        rules = association_rules(itemsets, thresholds.min_confidence).filter(
            F.size("consequent") == 1
        )
        return cls(
            rules.select(
                F.col("antecedent").alias("items"), F.inline("consequent"), "confidence"
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleModel:
        """Read a saved model."""
        return cls(read_table(spark, path, _RULES_SCHEMA))

    def save(self, path: str) -> None:
        """Write the model as Parquet to `path`, which must not already exist."""
        self.rules.write.parquet(path)

    def suggest(self, delivery: DataFrame) -> DataFrame:
        """Return the predicted pairs missing from each file, with the matching rule count and highest confidence."""
        predicted_pairs = (
            match_itemsets_to_baskets(delivery, self.rules, "source_file")
            .groupBy("source_file", *PAIR_KEYS)
            .agg(
                F.count("*").alias("rule_count"),
                F.max("confidence").alias("best_confidence"),
            )
        )
        existing_pairs = keep_matching(
            delivery.select("source_file", *PAIR_KEYS),
            self.rules.select(*PAIR_KEYS).distinct(),
        )
        return drop_matching(predicted_pairs, existing_pairs.distinct())
