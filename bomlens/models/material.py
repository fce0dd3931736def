"""Predict the material of a line from its component and description.

Materials are an open set that grows with the data, which rules out classifiers with per-class weights.
The model is a decision list (Yarowsky, 1994) stored in lookup tables: a known component maps to its most
frequent material, and an unknown one falls back to the highest-scoring token in its description.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.functions.aggregates import max_by_weight
from bomlens.functions.keys import extract_component_code
from bomlens.operators.joins import lookup
from bomlens.schemas import PAIR_KEYS
from bomlens.tasks import run_concurrently
from bomlens.workspace import materialize

# Pseudocounts added to the score's denominator, so that predictions with little support score low.
_COMPONENT_SMOOTHING = 1
_TOKEN_SMOOTHING = 5
# Token added to every line. It contains a space, so it can't collide with a word.
_FALLBACK_TOKEN = "any line"


@dataclass(frozen=True)
class MaterialModel:
    """The best `predicted_material` and its `score` for each component `code` and each description token (`clue`)."""

    by_component: DataFrame
    by_clue: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> MaterialModel:
        """Fit the model on cleaned historical lines.

        Component support is counted in lines. Token support is counted in distinct components, so that one
        component on millions of lines doesn't dominate the prediction for every part that shares a token with it.
        """
        pair_descriptions = materialize(
            history.groupBy(*PAIR_KEYS, "description").count(), "described-pairs"
        )
        component_counts = pair_descriptions.groupBy(
            _normalize_component_code(), "material"
        ).agg(F.sum("count").alias("cases"))
        token_counts = (
            pair_descriptions.select(
                *PAIR_KEYS, F.explode(_tokenize_description()).alias("clue")
            )
            .groupBy("clue", "material")
            .agg(F.count_distinct("component").alias("cases"))
        )
        tables = run_concurrently(
            history.sparkSession,
            lambda: _select_best_material(
                component_counts, "code", _COMPONENT_SMOOTHING
            ),
            lambda: _select_best_material(token_counts, "clue", _TOKEN_SMOOTHING),
        )
        return cls(*tables)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_material` and a `score` from 0 to 1 to rows with `component` and `description`.

        Both are null only if the history was empty.
        """
        joined = lookup(
            df.select("*", _normalize_component_code()),
            self.by_component,
            ["code"],
            "left",
        ).drop("code")
        joined = materialize(joined, "matched-rows")
        unmatched = joined.filter(F.col("score").isNull()).select(*df.columns)
        tokens = (
            unmatched.select("description")
            .distinct()
            .withColumn("clue", F.explode(_tokenize_description()))
        )
        description_predictions = (
            lookup(tokens.select(_description_id(), "clue"), self.by_clue, ["clue"])
            .groupBy("text_id")
            .agg(
                max_by_weight("predicted_material", "score").alias(
                    "predicted_material"
                ),
                F.max("score").alias("score"),
            )
        )
        fallback_rows = lookup(
            unmatched.select("*", _description_id()),
            description_predictions,
            ["text_id"],
            "left",
        ).drop("text_id")
        return joined.filter(F.col("score").isNotNull()).unionByName(fallback_rows)


def _normalize_component_code() -> Column:
    """Normalize the component again, so that a code entered in lower case matches its drawing's code."""
    return extract_component_code(F.col("component")).alias("code")


def _tokenize_description() -> Column:
    """Return the description's distinct words, a token marking its first word, and the fallback token."""
    text = F.upper("description")
    first_word_token = F.concat(F.lit("starts with "), F.substring_index(text, " ", 1))
    return F.array_union(
        F.split(text, " "), F.array(first_word_token, F.lit(_FALLBACK_TOKEN))
    )


def _description_id() -> Column:
    """Hash the description into a join key, so that long descriptions aren't shuffled once per token."""
    return F.unhex(F.sha2("description", 256)).alias("text_id")


def _select_best_material(counts: DataFrame, key: str, smoothing: int) -> DataFrame:
    best = counts.groupBy(key).agg(
        max_by_weight("material", "cases").alias("predicted_material"),
        (F.max("cases") / (F.sum("cases") + smoothing)).alias("score"),
    )
    return materialize(best, f"material-by-{key}")
