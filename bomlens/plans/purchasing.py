"""Purchasing reports that show what needs review in a delivery and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.functions.aggregates import max_by_weight
from bomlens.functions.keys import (
    extract_component_code,
    component_match_key,
    material_match_key,
)
from bomlens.functions.labels import (
    CRITICAL,
    NEW,
    NOT_RARE,
    RARE,
    is_incoming,
    round_metric,
)
from bomlens.operators.baskets import count_baskets
from bomlens.operators.classify import flag_critical, classify_pairs, with_status
from bomlens.operators.joins import flag_matching, keep_matching, lookup
from bomlens.operators.metrics import SUPPORT_LEVELS, count_files_by_side
from bomlens.operators.numbering import number_rows
from bomlens.schemas import PAIR_KEYS
from bomlens.settings import RARITY_THRESHOLD


def line_review_queue(
    lines: DataFrame, critical: DataFrame, threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Return every incoming line that is new, rare or critical, with its pair's support and labels."""
    labelled_lines = _label_delivery(
        lines.filter(is_incoming()), lines, critical, threshold
    )
    return labelled_lines.filter(
        (F.col("status") != NOT_RARE) | (F.col("critical_flag") == CRITICAL)
    )


def delivery_file_scorecard(
    lines: DataFrame, critical: DataFrame, threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Rank incoming files by their counts of urgent (critical and either new or rare), new and rare pairs."""
    uses = lines.filter(is_incoming()).select("source_file", *PAIR_KEYS).distinct()
    status = F.col("status")
    is_critical = F.col("critical_flag") == CRITICAL
    scorecards = (
        _label_delivery(uses, lines, critical, threshold)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("pair_count"),
            F.count_if(status == NEW).alias("new_pairs"),
            F.count_if(status == RARE).alias("rare_pairs"),
            F.count_if(is_critical).alias("critical_pairs"),
            F.count_if(is_critical & (status != NOT_RARE)).alias("urgent_pairs"),
        )
        .withColumn(
            "unusual_share",
            (F.col("new_pairs") + F.col("rare_pairs")) / F.col("pair_count"),
        )
    )
    sort_order = [
        F.desc("urgent_pairs"),
        F.desc("new_pairs"),
        F.desc("rare_pairs"),
        "source_file",
    ]
    return number_rows(scorecards, sort_order, "review_rank")


def new_pair_causes(lines: DataFrame) -> DataFrame:
    """Classify each new pair by which of its keys the history lacks, and add the component's usual material."""
    pairs = count_files_by_side(lines, SUPPORT_LEVELS).per(*PAIR_KEYS)
    known_pairs = pairs.filter(F.col("history_files") > 0)
    usual_materials = known_pairs.groupBy("component").agg(
        max_by_weight("material", "history_files").alias("usual_material"),
        F.max("history_files").alias("usual_files"),
    )
    new_pairs = lookup(
        pairs.filter(F.col("history_files") == 0),
        usual_materials,
        ["component"],
        "left",
    )
    new_pairs = flag_matching(
        new_pairs, known_pairs.select("material").distinct(), "knows_material"
    )
    is_known_component = F.col("usual_files").isNotNull()
    is_known_material = F.col("knows_material")
    cause = (
        F.when(is_known_component & is_known_material, "new_combination")
        .when(is_known_component, "new_material")
        .when(is_known_material, "new_component")
        .otherwise("both_new")
    )
    return new_pairs.select(
        *PAIR_KEYS,
        cause.alias("cause"),
        "incoming_files",
        "usual_material",
        "usual_files",
    )


def misspelled_new_pairs(lines: DataFrame) -> DataFrame:
    """Find new pairs that are likely misspellings of a known pair, each with its most frequent match.

    A lower-case code keeps its suffix, and an extra space or dash creates a different material. Both cause
    a false "New" status that needs a correction in the workbook rather than a purchase.
    """
    match_keys = {
        "loose_component": component_match_key(F.col("component")),
        "loose_material": material_match_key(F.col("material")),
    }
    pairs = (
        count_files_by_side(lines, SUPPORT_LEVELS)
        .per(*PAIR_KEYS)
        .withColumns(match_keys)
    )
    known_pairs = (
        pairs.filter(F.col("history_files") > 0)
        .withColumn("pair", F.struct(*PAIR_KEYS))
        .groupBy(*match_keys)
        .agg(
            max_by_weight("pair", "history_files").alias("known"),
            F.max("history_files").alias("known_files"),
        )
    )
    matched = lookup(
        pairs.filter(F.col("history_files") == 0), known_pairs, list(match_keys)
    )
    known_columns = [F.col("known")[key].alias(f"known_{key}") for key in PAIR_KEYS]
    return matched.select(*PAIR_KEYS, "incoming_files", *known_columns, "known_files")


def material_substitutions(lines: DataFrame, critical: DataFrame) -> DataFrame:
    """Summarize incoming substitutions of a component's usual material with one that is new to that component.

    Results are grouped by usual and new material, so a change across many components is reviewed only once.
    """
    substitutions = (
        new_pair_causes(lines)
        .filter(F.col("usual_material").isNotNull())
        .select(*PAIR_KEYS, "usual_material")
    )
    affected_lines = lookup(
        lines.filter(is_incoming()), flag_critical(substitutions, critical), PAIR_KEYS
    )
    critical_component = F.when(F.col("critical_flag") == CRITICAL, F.col("component"))
    return affected_lines.groupBy(
        "usual_material", F.col("material").alias("new_material")
    ).agg(
        F.count_distinct("component").alias("components"),
        F.count_distinct(critical_component).alias("critical_components"),
        F.count_distinct("source_file").alias("incoming_files"),
    )


def critical_exposure(
    lines: DataFrame, critical: DataFrame, threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Compute usage counts for each critical id, and suggest the probable component for unmatched ids.

    Only lines whose component matches a critical id or its extracted code are aggregated.
    """
    critical_ids = critical.select(
        "item_id", extract_component_code(F.col("item_id")).alias("code")
    )
    candidates = critical_ids.select(
        F.explode(F.array("item_id", "code")).alias("component")
    ).distinct()
    counts = count_files_by_side(keep_matching(lines, candidates))

    support = round_metric(F.col("files") / count_baskets(lines))
    pairs = with_status(
        counts.per(*PAIR_KEYS).withColumn("support", support), threshold
    )
    pair_counts = pairs.groupBy("component").agg(
        F.count("*").alias("materials"),
        F.count_if(F.col("status") == NEW).alias("new_pairs"),
        F.count_if((F.col("status") == RARE) & (F.col("incoming_files") > 0)).alias(
            "rare_pairs"
        ),
    )
    components = counts.per("component")
    usage = components.join(pair_counts, "component").withColumnRenamed(
        "component", "item_id"
    )

    flagged_ids = flag_matching(
        critical_ids,
        components.select(F.col("component").alias("code")),
        "code_is_used",
    )
    suggestion = F.when(
        F.col("materials").isNull() & F.col("code_is_used"), F.col("code")
    )
    count_columns = [
        "history_files",
        "incoming_files",
        "materials",
        "new_pairs",
        "rare_pairs",
    ]
    exposure = flagged_ids.join(usage, "item_id", "left")
    return exposure.select(
        "item_id", *count_columns, suggestion.alias("probable_component")
    ).fillna(0, count_columns)


def _label_delivery(
    df: DataFrame, lines: DataFrame, critical: DataFrame, threshold: float
) -> DataFrame:
    statuses = classify_pairs(count_files_by_side(lines, SUPPORT_LEVELS), threshold)
    incoming_pairs = statuses.filter(F.col("incoming_files") > 0).select(
        *PAIR_KEYS, "support", "status"
    )
    return lookup(df, flag_critical(incoming_pairs, critical), PAIR_KEYS)
