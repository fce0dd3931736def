"""Quality filtering with cutoffs calibrated on labelled documents to bound the false rejection rate.

Two base rules apply to every document: it needs at least MIN_WORDS words, with at most MAX_REPEAT_PERCENT
of them in repeated passages. For documents that pass, `risk_control` calibrates a cutoff per stratum for each
additional rule. Labels are used only for calibration, so they all form the holdout set. No UDFs are used.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.llm.documents import document_key, sanitised_text, join_decisions
from bomlens.llm.risk_control import RiskGuarantee, choose_cutoffs, ceil_to_grid
from bomlens.llm.storage import store
from bomlens.llm.text_measures import measure_text

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def default_rules() -> dict[str, Column]:
    """Return the default rules as ratios of `measure_text` counts, from 0 to 1, where higher is worse."""
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
        "non_letters": F.try_divide("n_non_letters", "word_chars"),
        "repeats": F.try_divide("n_repeat_words", "n_words"),
    }


@dataclass(frozen=True)
class QualityReport:
    """Result of `evaluate_quality`.

    verdicts
        One row per input row, with `doc_id`, `key`, the `measure_text` counts, `base_failed`,
        `failed_rules` (the calibrated rules it violates) and `kept`.
    cutoffs
        The cutoffs per stratum and their calibration statistics, as returned by `choose_cutoffs`.
    kept_documents
        The input rows that pass all rules, unchanged.
    """

    verdicts: DataFrame
    cutoffs: DataFrame
    kept_documents: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
    rules: Mapping[str, Column] | None = None,
) -> QualityReport:
    """Compute text metrics once, calibrate on `labels` (`doc_id`, `quality` 0 or 1), and evaluate every document.

    Null and empty texts fail the base rules. Null is a separate stratum. A stratum with too few labels to
    validate a cutoff uses only the base rules. A value equal to its cutoff passes. Null labels are ignored,
    and a document with conflicting labels counts as good. Duplicate rows count once during calibration, but
    every row gets a verdict, including duplicates and rows with a null ID.
    """
    rules = rules or default_rules()
    counts = docs.select(
        document_key(stratum_col),
        F.struct(F.col(stratum_col).alias("name")).alias("stratum"),
        measure_text(sanitised_text()).alias("counts"),
    )
    metrics = store(counts, "measures").select(
        "key.doc_id", "key", "stratum", "counts.*"
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics = metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )

    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("good")).dropna()
    )
    holdout = (
        metrics.filter(~F.col("base_failed")).distinct().join(doc_labels, "doc_id")
    )
    cutoffs = store(choose_cutoffs(holdout, rules, guarantee), "cutoffs")
    verdicts = _apply_cutoffs(metrics, cutoffs, rules)
    accepted_docs = join_decisions(
        docs,
        verdicts.filter(~F.col("kept")).select("key"),
        stratum_col,
        how="left_anti",
    )
    return QualityReport(
        verdicts,
        cutoffs.withColumn("stratum", F.col("stratum.name")),
        accepted_docs.select("row.*"),
    )


def _apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Apply per-stratum cutoffs, materialised so Spark can broadcast them if small or else split skewed partitions."""
    cutoffs_by_rule = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    stratum_cutoffs = store(
        cutoffs.groupBy("stratum").agg(cutoffs_by_rule.alias("cutoffs")),
        "stratum-cutoffs",
    )
    violations = [
        F.when(ceil_to_grid(ratio) > F.col("cutoffs")[name], name)
        for name, ratio in rules.items()
    ]
    return (
        metrics.join(stratum_cutoffs, "stratum", "left")
        .withColumn("failed_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("stratum", "cutoffs")
    )
