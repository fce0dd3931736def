"""Cutoff calibration with a bounded false rejection rate, based on Learn then Test (Angelopoulos et al., 2021).

A rule rejects a document whose value, a ratio from 0 to 1, exceeds the rule's cutoff. For every cutoff on a
fixed grid, an exact binomial test checks whether the false rejection rate could exceed the rule's budget.
This is equivalent to a Clopper-Pearson upper bound on the rate.

The false rejection budget is split evenly across rules, so the union bound holds. The significance level is
split evenly across all (stratum, rule) pairs (Bonferroni correction). The cutoffs of one rule need no further
correction: they are nested, so they amount to fixed-sequence testing from lenient to strict.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.llm.storage import store

GRID_STEPS = 200


@dataclass(frozen=True)
class RiskGuarantee:
    """With probability `confidence`, no stratum's false rejection rate exceeds `false_rejection`."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise InputError(
                "the false rejection rate must lie between 0 and 1, and the confidence between 0.5 and 1"
            )


def ceil_to_grid(ratio: Column) -> Column:
    """Clamp a ratio to [0, 1] and round it up to the cutoff grid. Null (a zero denominator) is treated as 0."""
    return (
        F.ceil(F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0)) * GRID_STEPS)
        / GRID_STEPS
    )


def max_tolerated_errors(trials: Column, rate: float, significance: Column) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= significance, or -1 if even k = 0 fails.

    The CDF is summed exactly. Each term is derived from the previous one in log space to avoid overflow.
    """

    def make_state(log_term: Column, tail: Column, tolerated: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), tail.alias("tail"), tolerated.alias("tolerated")
        )

    def add_term(acc: Column, errors: Column) -> Column:
        tail = acc["tail"] + F.exp(acc["log_term"])
        next_log_term = acc["log_term"] + F.log(
            (trials - errors) / (errors + 1) * rate / (1 - rate)
        )
        return make_state(
            next_log_term,
            tail,
            F.when(tail <= significance, errors).otherwise(acc["tolerated"]),
        )

    initial_state = make_state(
        trials * math.log1p(-rate), F.lit(0.0), F.lit(-1).cast("long")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * rate)), initial_state, add_term
    )["tolerated"]


def choose_cutoffs(
    holdout: DataFrame, rules: Mapping[str, Column], guarantee: RiskGuarantee
) -> DataFrame:
    """Calibrate rules on a `holdout` containing `stratum`, a boolean `good`, and the rules' input columns.

    The guarantee holds simultaneously for all cutoffs that pass their test. Each rule uses the one with the fewest
    misclassifications, taking the median on ties. A rule is omitted if no valid cutoff reduces misclassifications.

    Returns `stratum`, `rule`, `cutoff`, and the statistics `n_good`, `good_rejected`, `tolerated`, `bad_rejected`.
    """
    rule_values = [
        F.struct(F.lit(name).alias("rule"), ceil_to_grid(ratio).alias("value"))
        for name, ratio in rules.items()
    ]
    counts = store(
        holdout.select("stratum", "good", F.inline(F.array(*rule_values)))
        .groupBy("stratum", "rule", "value")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")),
        "rule-values",
    )
    n_tests = counts.select("stratum", "rule").distinct().count()
    significance = F.lit((1 - guarantee.confidence) / max(n_tests, 1))
    histograms = counts.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n_good"),
        F.collect_list(F.struct("value", "good", "bad")).alias("histogram"),
    )
    max_errors = max_tolerated_errors(
        F.col("n_good"), guarantee.false_rejection / len(rules), significance
    )
    candidates = (
        histograms.withColumn("tolerated", max_errors)
        .withColumn(
            "cutoff",
            F.explode(
                F.transform(
                    F.sequence(F.lit(0), F.lit(GRID_STEPS)), lambda k: k / GRID_STEPS
                )
            ),
        )
        .withColumns(
            {
                "good_rejected": _count_above_cutoff("good"),
                "bad_rejected": _count_above_cutoff("bad"),
            }
        )
    )
    valid_cutoffs = store(candidates.drop("histogram"), "trials").filter(
        F.col("good_rejected") <= F.col("tolerated")
    )
    best_cutoffs = _select_median_best_cutoff(
        valid_cutoffs, gain=F.col("bad_rejected") - F.col("good_rejected")
    )
    return best_cutoffs.select(
        "stratum",
        "rule",
        "cutoff",
        "n_good",
        "good_rejected",
        "tolerated",
        "bad_rejected",
    )


def _count_above_cutoff(label: str) -> Column:
    buckets_above = F.filter(
        "histogram", lambda bucket: bucket["value"] > F.col("cutoff")
    )
    return F.aggregate(
        buckets_above, F.lit(0).cast("long"), lambda acc, bucket: acc + bucket[label]
    )


def _select_median_best_cutoff(valid_cutoffs: DataFrame, gain: Column) -> DataFrame:
    """Select the median cutoff with the highest positive gain. Each window has at most one row per grid point."""
    window = Window.partitionBy("stratum", "rule")
    top_ranked = (
        valid_cutoffs.filter(gain > 0)
        .withColumn("rank", F.rank().over(window.orderBy(gain.desc())))
        .filter("rank = 1")
    )
    is_median = (
        F.row_number().over(window.orderBy("cutoff"))
        == F.floor(F.count("*").over(window) / 2) + 1
    )
    return top_ranked.withColumn("is_middle", is_median).filter("is_middle")
