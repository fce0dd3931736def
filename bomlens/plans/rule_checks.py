"""Validate a delivery against association rules mined from the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.operators.joins import flag_matching, keep_matching, lookup
from bomlens.operators.rules import ANTECEDENT_COLUMNS, CONSEQUENT_COLUMNS
from bomlens.schemas import PAIR_KEYS
from bomlens.settings import HISTORY_RULE_THRESHOLDS
from bomlens.workspace import materialize

_RULE_KEYS = [*ANTECEDENT_COLUMNS, *CONSEQUENT_COLUMNS]


class RuleCheck:
    """Evaluates one-to-one rules from `mine_pair_rules` against the baskets of a delivery."""

    def __init__(self, rules: DataFrame, delivery: DataFrame) -> None:
        self._rules = materialize(rules.select(*_RULE_KEYS, "confidence"), "rules")
        components = F.explode(F.array("if_component", "then_component")).alias(
            "component"
        )
        matched = keep_matching(
            delivery.select("source_file", *PAIR_KEYS),
            self._rules.select(components).distinct(),
        )
        self._uses = materialize(matched.distinct(), "rule-items")

    def violations(self) -> DataFrame:
        """Return one row per file and rule where the antecedent is present and the consequent is missing.

        `found_material` is a material the file uses for the consequent's component, or null if there is none.
        """
        found_materials = self._uses.groupBy(
            "source_file", F.col("component").alias("then_component")
        ).agg(F.min("material").alias("found_material"))
        violations = self._trials().filter(~F.col("is_met"))
        enriched = lookup(
            violations, found_materials, ["source_file", "then_component"], "left"
        )
        return enriched.select(
            "source_file", *_RULE_KEYS, "confidence", "found_material"
        )

    def drift(
        self, min_confidence: float = HISTORY_RULE_THRESHOLDS.min_confidence
    ) -> DataFrame:
        """Return each rule's confidence in the delivery with a verdict: holds, broken or untested."""
        by_rule = self._trials().groupBy(*_RULE_KEYS)
        counts = by_rule.agg(
            F.count("*").alias("incoming_if"),
            F.count_if("is_met").alias("incoming_both"),
        )
        confidence = F.col("incoming_confidence")
        verdict = F.when(confidence >= min_confidence, "holds").when(
            confidence.isNotNull(), "broken"
        )
        return (
            self._rules.withColumnRenamed("confidence", "history_confidence")
            .join(counts, _RULE_KEYS, "left")
            .fillna(0, ["incoming_if", "incoming_both"])
            .withColumn(
                "incoming_confidence", F.try_divide("incoming_both", "incoming_if")
            )
            .withColumn("verdict", verdict.otherwise("untested"))
        )

    def _trials(self) -> DataFrame:
        """Return one row per file and rule with a matching antecedent; `is_met` flags a matching consequent."""
        triggered = lookup(
            self._uses.toDF("source_file", *ANTECEDENT_COLUMNS),
            self._rules,
            ANTECEDENT_COLUMNS,
        )
        return flag_matching(
            triggered, self._uses.toDF("source_file", *CONSEQUENT_COLUMNS), "is_met"
        )
