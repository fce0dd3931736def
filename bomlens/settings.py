"""Thresholds and limits, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass

from bomlens.errors import InputError

# A pair is rare when its support (the fraction of all files containing it) is below this threshold.
RARITY_THRESHOLD = 0.035
# Number of historical workbooks read by the quick rules job.
QUICK_RULE_FILES = 5


def require_fraction(name: str, value: float) -> None:
    """Raise an InputError if the value is outside (0, 1]."""
    if not 0 < value <= 1:
        raise InputError(f"{name} must be above 0 and at most 1, not {value}")


def require_file_limit(limit: int | None) -> None:
    """Raise an InputError if the file limit isn't positive. None means no limit."""
    if limit is not None and limit < 1:
        raise InputError(f"the limit on files must be at least 1, not {limit}")


@dataclass(frozen=True)
class RuleThresholds:
    """Minimum support and confidence for a rule. Both are inclusive."""

    min_support: float
    min_confidence: float

    def __post_init__(self) -> None:
        require_fraction("the minimum support", self.min_support)
        require_fraction("the minimum confidence", self.min_confidence)


# Thresholds for historical rules, rules strong enough to trigger a warning, and rules mined from pruned lines.
HISTORY_RULE_THRESHOLDS = RuleThresholds(min_support=0.07, min_confidence=0.5)
STRONG_RULE_THRESHOLDS = RuleThresholds(min_support=0.07, min_confidence=0.8)
STATUS_RULE_THRESHOLDS = RuleThresholds(
    min_support=RARITY_THRESHOLD * 3, min_confidence=0.8
)


@dataclass(frozen=True)
class MiningSettings:
    """Settings for labeling pairs and pruning lines before rule mining.

    Components, materials and files are retained if their line count is at or above the `quantile` cutoff.
    The `max_files` largest remaining files are mined; None mines them all.
    """

    threshold: float = RARITY_THRESHOLD
    quantile: float = 0.9
    max_files: int | None = 2
    rules: RuleThresholds = STATUS_RULE_THRESHOLDS

    def __post_init__(self) -> None:
        require_fraction("the rarity threshold", self.threshold)
        require_file_limit(self.max_files)
        if not 0 <= self.quantile <= 1:
            raise InputError(
                f"the quantile must be between 0 and 1, not {self.quantile}"
            )
