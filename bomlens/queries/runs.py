"""End-to-end jobs and table maintenance. Each query reads its result back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens import cli
from bomlens.errors import InputError
from bomlens.functions.labels import is_incoming
from bomlens.jobs.compare import compare_delivery
from bomlens.jobs.ingest import ingest_archives
from bomlens.jobs.inventory import count_tables
from bomlens.jobs.mine import mine_delivery
from bomlens.jobs.quick_rules import quick_rules
from bomlens.jobs.upkeep import FlaggedPairs, PairTotals
from bomlens.operators.classify import find_novel_lines
from bomlens.operators.clean import split_sides
from bomlens.queries.dataset import Dataset
from bomlens.queries.loading import LINE_OUTPUT_COLUMNS
from bomlens.schemas import PAIR_KEYS
from bomlens.sources.critical import load_critical_items
from bomlens.sources.history import ABSORB_ALL, ABSORB_NOVEL, History, save_snapshot
from bomlens.sources.sinks import ReportFolder
from bomlens.tasks import run_concurrently
from bomlens.workspace import materialize, new_app_temp_path


def compare_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare zipped workbooks, write five reports, update the history, and return the merged report."""
    return compare_delivery(*_prepare_run_inputs(spark, data_dir))["merged_report"]


def mine_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine zipped workbooks, write the reports, update the history, and return the pair catalog."""
    return mine_delivery(*_prepare_run_inputs(spark, data_dir))["pair_catalog"]


def sample_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the one-to-one rules mined from the first five historical workbooks."""
    reports = ReportFolder(spark, new_app_temp_path(spark, "run"))
    return quick_rules(Dataset(spark, data_dir).table("bom_archives"), reports)[
        "historical_rules_report"
    ]


def command_line_run(
    spark: SparkSession, data_dir: str, threshold: float = 0.01
) -> DataFrame:
    """Run the comparison through the CLI, merging all lines into the history, and return counts per output table."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_app_temp_path(spark, "run")
    input_args = [
        "--lines",
        dataset.path("bom_lines"),
        "--critical",
        dataset.path("critical_list"),
    ]
    options = ["--threshold", str(threshold), "--absorb", ABSORB_ALL, "--quiet"]
    if exit_code := cli.main(
        ["compare", *input_args, "--output", output_dir, *options], spark
    ):
        raise InputError(f"the comparison ended with status {exit_code}")
    folder = ReportFolder(spark, output_dir)
    reports = {
        name: spark.read.parquet(folder.location(name)) for name in folder.names()
    }
    return count_tables(
        reports | {"history": History(spark, f"{output_dir}/history").read()}
    )


def absorb_novel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only unseen pairs into a history table twice, and return the stored incoming lines."""
    return (
        _merge_delivery_twice(spark, data_dir, ABSORB_NOVEL)
        .filter(is_incoming())
        .select(*LINE_OUTPUT_COLUMNS)
    )


def absorb_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery to a history table twice, and return line and pair counts per batch and file."""
    pair_counts = (
        _merge_delivery_twice(spark, data_dir, ABSORB_ALL)
        .groupBy("batch_seq", "source_file", *PAIR_KEYS)
        .agg(F.count("*").alias("lines"), F.count_if(is_incoming()).alias("absorbed"))
    )
    return pair_counts.groupBy("batch_seq", "source_file").agg(
        F.sum("lines").alias("line_count"),
        F.sum("absorbed").alias("absorbed_lines"),
        F.count("*").alias("pair_count"),
    )


def upsert_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical pair totals, upsert the delivery twice, and return the stored table."""
    historical, incoming = split_sides(Dataset(spark, data_dir).lines())
    totals = PairTotals(spark, new_app_temp_path(spark, "pair-totals"))
    for batch_name, lines in [
        ("start", historical),
        ("delivery", incoming),
        ("delivery", incoming),
    ]:
        totals.merge(batch_name, lines)
    return totals.read()


def write_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the history and the delivery's unseen pairs by file, then reload it as the next run would."""
    historical, incoming = split_sides(Dataset(spark, data_dir).lines())
    path = new_app_temp_path(spark, "snapshot")
    save_snapshot(
        historical.unionByName(
            materialize(find_novel_lines(incoming, historical), "novel-lines")
        ),
        path,
    )
    return (
        History(spark, path, numbered=True)
        .read()
        .select("source_file", "line_no", *PAIR_KEYS, "description")
    )


def refresh_critical_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pairs with their critical flags, apply an updated critical list, and return the changed flags."""
    dataset = Dataset(spark, data_dir)
    flagged_pairs = FlaggedPairs(spark, new_app_temp_path(spark, "flagged-pairs"))
    _, updated_critical = run_concurrently(
        spark,
        lambda: flagged_pairs.rebuild(dataset.lines(), dataset.critical()),
        lambda: load_critical_items(dataset.table("critical_workbook")),
    )
    flagged_pairs.apply_edition(updated_critical)
    return flagged_pairs.changes()


def _prepare_run_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, ReportFolder, History]:
    dataset = Dataset(spark, data_dir)
    output_dir = new_app_temp_path(spark, "run")
    ingested, critical = run_concurrently(
        spark,
        lambda: ingest_archives(dataset.table("bom_archives"), output_dir),
        lambda: load_critical_items(
            dataset.table("critical_workbook"), reports=ReportFolder(spark, output_dir)
        ),
    )
    return (
        ingested.lines,
        critical,
        ReportFolder(spark, output_dir),
        History(spark, f"{output_dir}/history"),
    )


def _merge_delivery_twice(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    """Merge the delivery twice to simulate a scheduler retry, and return the stored history."""
    historical, incoming = split_sides(Dataset(spark, data_dir).lines())
    history = History(spark, new_app_temp_path(spark, "history"))
    history.absorb("start", historical)
    history.absorb("delivery", incoming, policy)
    history.absorb("delivery", incoming, policy)
    return history.read()
