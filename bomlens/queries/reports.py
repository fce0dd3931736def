"""Pair-level and line-level report queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.functions.labels import is_incoming
from bomlens.operators.classify import label_pairs
from bomlens.operators.metrics import count_files_by_side, pair_metrics
from bomlens.operators.uses import pair_uses
from bomlens.plans import catalog
from bomlens.plans.comparison import Comparison
from bomlens.queries.dataset import Dataset
from bomlens.sources.sinks import ReportFolder
from bomlens.workspace import new_app_temp_path


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and their sum for each pair, counting files rather than lines."""
    return pair_metrics(Dataset(spark, data_dir).lines())


def historical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical pair with its first line, metrics, rarity and critical flag."""
    return _build_comparison(spark, data_dir).historical_report()


def incoming_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delivery with all earlier BOMs and flag new, rare and critical pairs."""
    return _build_comparison(spark, data_dir).incoming_report()


def merged_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine historical and incoming pairs in one table, with incoming rows highlighted."""
    return _build_comparison(spark, data_dir).merged_report()


def total_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's line count, metrics, rarity and critical flag."""
    return _build_comparison(spark, data_dir).total_count_report()


def pair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair with its scores, source files, description and labels."""
    return _build_catalog(spark, data_dir, F.lit(True))


def new_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog rows for pairs absent from the history. All their lines are in the delivery."""
    return catalog.new_pairs_report(_build_catalog(spark, data_dir, is_incoming()))


def priority_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pairs by support plus confidence."""
    return catalog.build_priority_report(metrics_report(spark, data_dir))


def line_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean lines in a global sequence, historical lines first."""
    return catalog.build_line_ledger(Dataset(spark, data_dir).lines())


def where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the pair-to-file mapping, optimized for lookups by component."""
    usage = catalog.where_used(Dataset(spark, data_dir).lines())
    return ReportFolder(spark, new_app_temp_path(spark, "lookup")).write(
        "where_used", usage
    )


def _build_comparison(spark: SparkSession, data_dir: str) -> Comparison:
    dataset = Dataset(spark, data_dir)
    return Comparison(dataset.lines(), dataset.critical())


def _build_catalog(spark: SparkSession, data_dir: str, side: Column) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    lines = dataset.lines()
    usage = pair_uses(lines)
    counts = count_files_by_side(usage)
    return catalog.pair_catalog(
        lines.filter(side),
        usage.filter(side),
        label_pairs(counts, dataset.critical()),
        counts,
    )
