"""Score each BOM's supply risk by how far it deviates from typical historical BOMs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomlens.functions.labels import CRITICAL, is_incoming
from bomlens.operators.classify import flag_critical
from bomlens.operators.groups import deduplicate_with_salt
from bomlens.operators.joins import lookup
from bomlens.operators.metrics import FileCounts, count_files
from bomlens.schemas import PAIR_KEYS
from bomlens.settings import RARITY_THRESHOLD
from bomlens.workspace import materialize

SIGNALS = ("novelty", "substitution", "rarity", "criticality")

# Ordering by these keys puts the incoming delivery after all historical batches.
_BATCH_KEYS = ("is_incoming", "batch_seq")
# Pseudocount of normal pairs added to each BOM, so that one unusual line in a tiny BOM doesn't inflate its score.
_SMOOTHING = 5
# Lower bound on a signal's standard deviation, in case it is constant in the history.
_MIN_STDDEV = 0.01
# Anomaly scores are binned on a log scale, so that a small histogram covers their whole range.
_BINS_PER_DOUBLING = 100


def compute_risk_signals(
    lines: DataFrame, critical: DataFrame, threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Compute the SIGNALS of each historical and incoming file (`is_incoming`) against the history only.

    novelty is the share of pairs absent from the history; substitution is the share with a known component
    in an unseen material; criticality is the share that are critical and either new or rare. rarity is the mean
    surprisal of the pairs, in bits. Historical files are evaluated point-in-time, against earlier batches only.
    Later batches would leak information that is unavailable for a delivery and make every delivery look risky.
    Files in the oldest batch have no earlier data, so they are evaluated leave-one-out within that batch.
    """
    batch_seq = F.when(is_incoming(), 0).otherwise(F.col("batch_seq"))
    tagged_lines = lines.withColumns(
        {"is_incoming": is_incoming(), "batch_seq": batch_seq}
    )
    file_pairs = materialize(
        deduplicate_with_salt(
            tagged_lines.select("source_file", *_BATCH_KEYS, *PAIR_KEYS),
            ["source_file"],
        ),
        "uses",
    )
    counts = count_files(
        file_pairs,
        [(*_BATCH_KEYS, *PAIR_KEYS), (*_BATCH_KEYS, "component"), _BATCH_KEYS],
    )
    pairs = _count_known_files(counts, PAIR_KEYS, "pair_files")
    pairs = lookup(
        pairs,
        _count_known_files(counts, ["component"], "component_files"),
        [*_BATCH_KEYS, "component"],
    )
    pairs = lookup(pairs, _count_known_files(counts, [], "all_files"), _BATCH_KEYS)

    share = (F.col("pair_files") + 1) / (F.col("all_files") + 1)
    is_unseen = F.col("pair_files") == 0
    is_rare_critical = (F.col("critical_flag") == CRITICAL) & (
        is_unseen | (share < threshold)
    )

    def smoothed_share(condition: Column) -> Column:
        return F.count_if(condition) / (F.count("*") + _SMOOTHING)

    return (
        lookup(file_pairs, flag_critical(pairs, critical), [*_BATCH_KEYS, *PAIR_KEYS])
        .groupBy("source_file", *_BATCH_KEYS)
        .agg(
            F.count("*").alias("pair_count"),
            smoothed_share(is_unseen).alias("novelty"),
            smoothed_share(is_unseen & (F.col("component_files") > 0)).alias(
                "substitution"
            ),
            (F.avg(F.rint(-1000 * F.log2(share))) / 1000).alias("rarity"),
            smoothed_share(is_rare_critical).alias("criticality"),
        )
        .drop("batch_seq")
    )


@dataclass(frozen=True)
class RiskModel:
    """The historical mean and standard deviation of each signal, and the share of BOMs below each anomaly score bin."""

    norms: Mapping[str, tuple[float, float]]
    share_below: Sequence[float]

    @classmethod
    def fit(cls, history_signals: DataFrame) -> RiskModel:
        """Fit on materialized `compute_risk_signals` output for historical files. Only a small histogram is collected."""
        moments = history_signals.agg(
            *[F.struct(F.avg(name), F.stddev_pop(name)) for name in SIGNALS]
        ).first()
        signal_stats = {
            name: (round(mean or 0.0, 6), max(round(stddev or 0.0, 6), _MIN_STDDEV))
            for name, (mean, stddev) in zip(SIGNALS, moments)
        }
        histogram = dict(
            history_signals.groupBy(_score_bin(_anomaly_score(signal_stats)))
            .count()
            .collect()
        )
        cumulative_counts = accumulate(
            (
                histogram.get(bin_index, 0)
                for bin_index in range(max(histogram, default=-1) + 1)
            ),
            initial=0,
        )
        total_files = max(sum(histogram.values()), 1)
        return cls(signal_stats, [count / total_files for count in cumulative_counts])

    def score(self, signals: DataFrame) -> DataFrame:
        """Add the anomaly score (`departure`), its top contributing signal (`main_reason`), and `risk_score`.

        `risk_score` ranges from 0 to 1: it is the share of historical BOMs with a lower anomaly score.
        """
        z_scores = _positive_z_scores(self.norms)
        top_signal = F.greatest(
            *[
                F.struct(z_scores[name].alias("size"), F.lit(name).alias("name"))
                for name in SIGNALS
            ]
        )
        share_below = F.from_json(F.lit(str(list(self.share_below))), "array<double>")
        max_risk_score = F.lit(self.share_below[-1])
        return (
            signals.withColumn("departure", _anomaly_score(self.norms))
            .withColumn(
                "main_reason",
                F.when(F.col("departure") > 0, top_signal["name"]).otherwise("none"),
            )
            .withColumn(
                "risk_score",
                F.coalesce(
                    F.get(share_below, _score_bin(F.col("departure"))), max_risk_score
                ),
            )
        )


def score_delivery(
    lines: DataFrame, critical: DataFrame, threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Fit a RiskModel on the historical files and score the incoming ones."""
    signals = materialize(compute_risk_signals(lines, critical, threshold), "signals")
    model = RiskModel.fit(signals.filter(~F.col("is_incoming")))
    return model.score(signals.filter("is_incoming").drop("is_incoming"))


def _count_known_files(
    counts: FileCounts, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count the other files known to contain each key as of each batch. A window partition has one row per batch."""
    earlier_batches = (
        Window.partitionBy(*keys)
        .orderBy(*_BATCH_KEYS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    oldest_batch = (
        counts.per(*_BATCH_KEYS)
        .filter(~F.col("is_incoming"))
        .agg(F.min("batch_seq"))
        .scalar()
    )
    peer_count = F.when(
        ~F.col("is_incoming") & (F.col("batch_seq") == oldest_batch), F.col("files") - 1
    ).otherwise(0)
    known_count = F.zeroifnull(F.sum("files").over(earlier_batches)) + F.col("peers")
    return (
        counts.per(*_BATCH_KEYS, *keys)
        .withColumn("peers", peer_count)
        .select(*_BATCH_KEYS, *keys, known_count.alias(output_col))
    )


def _positive_z_scores(
    signal_stats: Mapping[str, tuple[float, float]],
) -> dict[str, Column]:
    """Return each signal's z-score, clipped at 0 so that a below-average signal can't offset another risk."""
    return {
        name: F.greatest((F.col(name) - mean) / stddev, F.lit(0.0))
        for name, (mean, stddev) in signal_stats.items()
    }


def _anomaly_score(signal_stats: Mapping[str, tuple[float, float]]) -> Column:
    return F.sqrt(
        sum(z_score**2 for z_score in _positive_z_scores(signal_stats).values())
    )


def _score_bin(anomaly_score: Column) -> Column:
    return F.ceil(F.log2(1 + anomaly_score) * _BINS_PER_DOUBLING).cast("int")
