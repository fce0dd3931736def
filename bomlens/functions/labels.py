"""Source types, metric rounding and classification labels used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bomlens.settings import RARITY_THRESHOLD

# Values of the source_type, status and critical_flag columns.
HISTORICAL, INCOMING = "Historical", "To_be_Added"
NEW, RARE, NOT_RARE = "New", "Rare", "Not Rare"
CRITICAL, SAFE = "Critical", "Safe"


def is_incoming() -> Column:
    """Check whether a row belongs to the delivery. Any other source type is treated as historical."""
    return F.col("source_type") == INCOMING


def round_metric(metric: Column, digits: int = 5) -> Column:
    """Round to `digits` decimal places by scaling and rounding half to even in double precision.

    Spark's built-in rounding functions use the decimal representation and differ on ratios such as 23/320.
    """
    scale = float(10**digits)
    return F.rint(metric * scale) / scale


def classify_rarity(support: Column, threshold: float = RARITY_THRESHOLD) -> Column:
    """Return "Rare" if the rounded support is strictly below the threshold, otherwise "Not Rare"."""
    return F.when(support < threshold, RARE).otherwise(NOT_RARE)


def classify_status(
    is_new: Column, support: Column, threshold: float = RARITY_THRESHOLD
) -> Column:
    """Label rows absent from the history as "New" regardless of support, and classify the rest by rarity."""
    return F.when(is_new, NEW).otherwise(classify_rarity(support, threshold))
