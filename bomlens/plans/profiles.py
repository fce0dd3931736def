"""Rarity metrics by component, by material, and with files identified by path instead of name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.functions.aggregates import max_by_weight
from bomlens.functions.labels import CRITICAL, classify_rarity, round_metric
from bomlens.operators.classify import distinct_pairs, flag_critical, with_status
from bomlens.operators.joins import lookup
from bomlens.operators.metrics import count_files_by_side, pair_metrics
from bomlens.schemas import PAIR_KEYS
from bomlens.settings import RARITY_THRESHOLD


def component_material_profile(
    lines: DataFrame, threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Return each component's rarity, material count and top material by file count."""
    counts = count_files_by_side(lines)
    components = with_status(
        counts.per("component").withColumn("support", counts.support()), threshold
    )
    material_stats = (
        counts.per(*PAIR_KEYS)
        .groupBy("component")
        .agg(
            F.count("*").alias("materials"),
            max_by_weight("material", "files").alias("top_material"),
            F.max("files").alias("top_files"),
        )
    )
    return components.join(material_stats, "component").select(
        "component",
        F.col("files").alias("component_total"),
        "support",
        "status",
        "materials",
        "top_material",
        round_metric(F.col("top_files") / F.col("files")).alias("top_confidence"),
    )


def material_rarity(
    lines: DataFrame, critical: DataFrame, threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Return each material's rarity across all components, with its total and critical component counts."""
    counts = count_files_by_side(lines, [["material"]])
    materials = with_status(
        counts.per("material").withColumn("support", counts.support()), threshold
    )
    component_counts = (
        flag_critical(distinct_pairs(lines), critical)
        .groupBy("material")
        .agg(
            F.count("*").alias("components"),
            F.count_if(F.col("critical_flag") == CRITICAL).alias("critical_components"),
        )
    )
    return materials.join(component_counts, "material").select(
        "material",
        F.col("files").alias("file_count"),
        "incoming_files",
        "support",
        "status",
        "components",
        "critical_components",
    )


def metrics_by_path(
    lines: DataFrame, members: DataFrame, threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Compute pair metrics with files keyed by archive path and member path, so equal base names don't collide.

    The minimum `file_seq` per path serves as a surrogate key to avoid shuffling the two long strings.
    """
    path_keys = ["archive_path", "member_path"]
    path_ids = members.groupBy(*path_keys).agg(F.min("file_seq").alias("path_id"))
    workbooks = lookup(members, path_ids, path_keys).select("file_seq", "path_id")
    metrics = pair_metrics(lookup(lines, workbooks, ["file_seq"]), file="path_id")
    return metrics.withColumn("status", classify_rarity(F.col("support"), threshold))
