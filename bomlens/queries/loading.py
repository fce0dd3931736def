"""Queries that ingest and clean BOMs, and audit the data that gets skipped, dropped or merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.functions.members import is_workbook_path
from bomlens.jobs import ingest
from bomlens.plans import audits
from bomlens.queries.dataset import Dataset
from bomlens.schemas import PAIR_KEYS
from bomlens.sources import archives, critical, workbooks
from bomlens.sources.history import History
from bomlens.sources.sinks import ReportFolder
from bomlens.workspace import new_app_temp_path

# Omits archive_id because clean lines read from the decoded rows table have no source archive.
LINE_OUTPUT_COLUMNS = (
    "file_seq",
    "row_seq",
    "batch_seq",
    *PAIR_KEYS,
    "description",
    "source_file",
    "source_type",
)


def clean_bom_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete BOM lines, with component codes extracted and keys normalized."""
    return Dataset(spark, data_dir).lines().select(*LINE_OUTPUT_COLUMNS)


def scan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries of each readable archive in stored order, with a checksum and a workbook flag."""
    entries = archives.scan_archives(Dataset(spark, data_dir).table("bom_archives"))
    return entries.filter(F.col("member_no") != archives.WHOLE_ARCHIVE).select(
        "archive_id",
        "member_no",
        "batch_seq",
        "member_path",
        "size_bytes",
        F.sha2("content", 256).alias("content_sha256"),
        is_workbook_path(F.col("member_path")).alias("is_workbook"),
    )


def read_bom_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows from standalone workbooks with different layouts into a common schema."""
    raw_rows = workbooks.read_bom_sheets(
        Dataset(spark, data_dir).table("loose_workbooks")
    )
    raw_cols = ("component_raw", "material_raw", "description_raw")
    return raw_rows.select(
        "workbook_id", "row_seq", "source_file", "has_description", *raw_cols
    )


def load_critical_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load normalized IDs and their occurrence counts from the critical components workbook."""
    reports = ReportFolder(spark, new_app_temp_path(spark, "critical"))
    return critical.load_critical_items(
        Dataset(spark, data_dir).table("critical_workbook"), reports=reports
    )


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all zipped workbooks, quarantine bad files, and return the stored clean lines."""
    ingested = ingest.ingest_archives(
        Dataset(spark, data_dir).table("bom_archives"),
        new_app_temp_path(spark, "ingest"),
    )
    return ingested.lines.select("archive_id", *LINE_OUTPUT_COLUMNS).withColumnRenamed(
        "file_seq", "member_no"
    )


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable archives and workbooks, and return them with their rejection reasons."""
    uploads = Dataset(spark, data_dir).table("bom_archives")
    return ingest.quarantine_bad_files(
        uploads, new_app_temp_path(spark, "quarantine")
    ).drop("archive_path")


def recover_rewritten_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines from workbooks with a "Material" header to a history table, and return them."""
    lines = ingest.extract_rewritten_lines(
        Dataset(spark, data_dir).table("bom_archives")
    )
    recovered = History(spark, new_app_temp_path(spark, "history")).absorb(
        "recovered", lines
    )
    member_no = F.col("file_seq").alias("member_no")
    return recovered.select(
        "archive_id",
        member_no,
        "row_seq",
        "batch_seq",
        "source_file",
        *PAIR_KEYS,
        "description",
    )


def screen_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each archive entry as ignored, unreadable, skipped, empty or used."""
    dataset = Dataset(spark, data_dir)
    return audits.screen_members(dataset.table("bom_members"), dataset.lines())


def header_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize workbook headers, including misspellings that cause files to be skipped."""
    return audits.header_census(Dataset(spark, data_dir).table("bom_members"))


def dropped_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rows dropped during cleaning for later repair, and count them by file and reason."""
    raw_lines = Dataset(spark, data_dir).table("bom_lines")
    ReportFolder(spark, new_app_temp_path(spark, "audit")).write(
        "dropped_lines", audits.find_dropped_lines(raw_lines)
    )
    return audits.dropped_lines_audit(raw_lines)


def component_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spellings per component, and identify variants that normalize to a separate component."""
    return audits.component_spellings(Dataset(spark, data_dir).table("bom_lines"))


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file names shared by multiple workbooks, which all metrics count as one BOM."""
    return audits.file_name_collisions(Dataset(spark, data_dir).lines())


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs added to or removed from BOMs resent under an existing file name."""
    return audits.resent_file_changes(Dataset(spark, data_dir).lines())
