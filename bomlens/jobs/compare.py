"""Quarterly job that compares a delivery against the history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bomlens.jobs.delivery import prepare_delivery
from bomlens.plans.comparison import Comparison
from bomlens.settings import RARITY_THRESHOLD, require_fraction
from bomlens.sources.history import ABSORB_NOVEL, History, require_policy
from bomlens.sources.sinks import ReportFolder
from bomlens.workspace import releasing_working_tables


@releasing_working_tables()
def compare_delivery(
    lines: DataFrame,
    critical: DataFrame,
    reports: ReportFolder,
    history: History,
    threshold: float = RARITY_THRESHOLD,
    policy: str = ABSORB_NOVEL,
    uploads: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the five comparison reports, merge the delivery into the history, and return the stored reports.

    See `prepare_delivery` for `uploads` and rerun behavior.
    """
    require_fraction("the rarity threshold", threshold)
    require_policy(policy)
    delivery = prepare_delivery(lines, history, uploads)
    output_tables = reports.write_all(
        Comparison(delivery.with_history, critical, threshold).tables()
    )
    delivery.absorb_into(history, policy)
    return output_tables
