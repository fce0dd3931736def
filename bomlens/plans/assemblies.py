"""Identify assemblies that contain new, rare or critical parts at any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.functions.labels import CRITICAL, NEW, RARE
from bomlens.operators.classify import flag_critical, classify_pairs
from bomlens.operators.hierarchy import roll_up
from bomlens.operators.joins import lookup
from bomlens.operators.metrics import SUPPORT_LEVELS, count_files_by_side
from bomlens.schemas import LOAD_ORDER, PAIR_KEYS
from bomlens.settings import RARITY_THRESHOLD
from bomlens.workspace import materialize


def build_assembly_warnings(
    lines: DataFrame,
    bom_levels: DataFrame,
    critical_parts: DataFrame,
    threshold: float = RARITY_THRESHOLD,
) -> DataFrame:
    """Return each line that has a BOM level, with its labels, `parent_row` and descendant counts by category.

    `bom_levels` contains the `bom_level` of each sheet row, keyed by load order. A row with no matching
    line can be a parent, but is neither counted nor returned.
    """
    statuses = classify_pairs(
        count_files_by_side(lines, SUPPORT_LEVELS), threshold
    ).select(*PAIR_KEYS, "status")
    labelled_lines = lookup(
        lines.drop("description"), flag_critical(statuses, critical_parts), PAIR_KEYS
    )
    sheet_rows = materialize(
        bom_levels.join(labelled_lines, list(LOAD_ORDER), "left"), "levelled-rows"
    )
    is_line = F.col("status").isNotNull()
    rollup_flags = {
        "lines_below": is_line,
        "new_below": F.col("status").eqNullSafe(NEW),
        "rare_below": F.col("status").eqNullSafe(RARE),
        "critical_below": F.col("critical_flag").eqNullSafe(CRITICAL),
    }
    return sheet_rows.filter(is_line).join(
        roll_up(
            sheet_rows.withColumns(rollup_flags), LOAD_ORDER[:-1], list(rollup_flags)
        ),
        list(LOAD_ORDER),
    )
