"""Review queues, profiles and trends derived from the pair metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bomlens.jobs.ingest import extract_lines_and_levels
from bomlens.operators.metrics import pair_metrics
from bomlens.operators.similarity import find_closest_known_boms
from bomlens.plans import assemblies, profiles, purchasing, shortages, trends
from bomlens.queries.dataset import Dataset
from bomlens.schemas import PAIR_KEYS
from bomlens.sources.critical import load_critical_items


def line_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new, rare or critical incoming line with its position in the workbook."""
    dataset = Dataset(spark, data_dir)
    queue = purchasing.line_review_queue(dataset.lines(), dataset.critical())
    label_cols = ("support", "status", "critical_flag")
    return queue.select(
        "file_seq", "row_seq", "source_file", *PAIR_KEYS, "description", *label_cols
    )


def delivery_file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the delivery's BOMs by their counts of new, rare and critical pairs."""
    dataset = Dataset(spark, data_dir)
    return purchasing.delivery_file_scorecard(dataset.lines(), dataset.critical())


def new_pair_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cause of each new pair and its component's historical material."""
    return purchasing.new_pair_causes(Dataset(spark, data_dir).lines())


def misspelled_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new pairs that are spelling variants of a known pair."""
    return purchasing.misspelled_new_pairs(Dataset(spark, data_dir).lines())


def material_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find material substitutions in the delivery and count the affected components."""
    dataset = Dataset(spark, data_dir)
    return purchasing.material_substitutions(dataset.lines(), dataset.critical())


def critical_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the usage of each critical component, including listed IDs with no match."""
    dataset = Dataset(spark, data_dir)
    return purchasing.critical_exposure(dataset.lines(), dataset.critical())


def critical_list_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find components that were unavailable for orders but aren't on the critical list, ranked by impact."""
    dataset = Dataset(spark, data_dir)
    return shortages.critical_list_candidates(
        dataset.lines(), dataset.table("bom_outcomes"), dataset.critical()
    )


def warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often new, rare and critical parts were unavailable, per delivery."""
    dataset = Dataset(spark, data_dir)
    return shortages.warning_backtest(
        dataset.table("bom_lines"), dataset.table("bom_outcomes"), dataset.critical()
    )


def assembly_warning_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, rare and critical descendants of each line in a multi-level BOM, at any depth."""
    dataset = Dataset(spark, data_dir)
    critical = load_critical_items(dataset.table("critical_workbook"))
    rollup = assemblies.build_assembly_warnings(
        *extract_lines_and_levels(dataset.table("bom_archives")), critical
    )
    line_cols = (
        "row_seq",
        "source_file",
        "source_type",
        *PAIR_KEYS,
        "status",
        "critical_flag",
        "bom_level",
        "parent_row",
    )
    descendant_cols = ("lines_below", "new_below", "rare_below", "critical_below")
    return rollup.selectExpr(
        "archive_id", "file_seq AS member_no", *line_cols, *descendant_cols
    )


def closest_known_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming BOM to the most similar historical BOM, to distinguish repeat orders from unique designs."""
    return find_closest_known_boms(Dataset(spark, data_dir).lines())


def component_material_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's rarity, material count and most common material."""
    return profiles.component_material_profile(Dataset(spark, data_dir).lines())


def material_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each material's rarity and its demand in the delivery."""
    dataset = Dataset(spark, data_dir)
    return profiles.material_rarity(dataset.lines(), dataset.critical())


def metrics_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair metrics using the full path as the BOM key."""
    dataset = Dataset(spark, data_dir)
    return profiles.metrics_by_path(dataset.lines(), dataset.table("bom_members"))


def purchase_pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair metrics on order lines to measure how common each supplier is for each purchased part."""
    metrics = pair_metrics(
        Dataset(spark, data_dir).table("lineitem"),
        ("l_partkey", "l_suppkey"),
        "l_orderkey",
    )
    return metrics.withColumnsRenamed(
        {"file_occurrence": "order_count", "component_total": "part_total"}
    )


def status_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each known pair's support before and after the delivery, and flag rarity threshold crossings."""
    return trends.status_shift(Dataset(spark, data_dir).lines())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review workload for each candidate rarity threshold."""
    return trends.threshold_sweep(Dataset(spark, data_dir).lines())


def delivery_novelty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute novelty and history growth per delivery."""
    dataset = Dataset(spark, data_dir)
    return trends.delivery_novelty_trend(dataset.lines(), dataset.table("deliveries"))


def pair_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each pair was first and last seen, to identify inactive and reactivated pairs."""
    return trends.pair_lifecycle(Dataset(spark, data_dir).lines())


def absorb_policy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much support is understated when only unseen pairs are merged into the history."""
    return trends.absorb_policy_gap(Dataset(spark, data_dir).lines())
