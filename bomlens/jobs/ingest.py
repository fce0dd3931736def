"""Ingest zipped workbooks into a table of cleaned lines and quarantine invalid files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.functions.keys import normalize_key
from bomlens.functions.members import (
    BOM_HEADERS,
    COMPONENT_HEADER,
    DESCRIPTION_HEADER,
    LEVEL_HEADER,
    MATERIAL_HEADER,
    REWRITTEN_MATERIAL_HEADER,
    base_name,
    has_header,
)
from bomlens.operators.clean import clean_lines
from bomlens.schemas import LINES_SCHEMA, LOAD_ORDER
from bomlens.sources.sinks import ReportFolder
from bomlens.sources.workbooks import (
    MISSING_COLUMNS,
    extract_bom_rows,
    decode_sheets,
    find_rejected_files,
    extract_sheet_cells,
    extract_workbook_entries,
)
from bomlens.workspace import materialize, releasing_working_tables


class IngestResult(NamedTuple):
    """Cleaned lines and rejected files. A line's `file_seq` is the position of its entry in the archive."""

    lines: DataFrame
    rejects: DataFrame


def extract_archive_lines(
    sheets: DataFrame, require_description: bool = True
) -> DataFrame:
    """Extract cleaned lines from decoded archive entries."""
    raw_lines = extract_bom_rows(sheets, "member_path").withColumnRenamed(
        "member_no", "file_seq"
    )
    return clean_lines(raw_lines, require_description)


def decode_entries(
    entries: DataFrame, require_description: bool = True
) -> IngestResult:
    """Decode the output of `extract_workbook_entries` once and derive both the lines and the rejects from it."""
    sheets = materialize(decode_sheets(entries), "sheets")
    return IngestResult(
        extract_archive_lines(sheets, require_description), find_rejected_files(sheets)
    )


@releasing_working_tables()
def ingest_archives(
    archives: DataFrame, output: str, strict: bool = False
) -> IngestResult:
    """Write the `lines` and `rejects` tables to `output`, overwriting existing ones, and return them.

    With `strict`, an unreadable archive or workbook raises InputError and nothing is written.
    """
    result = decode_entries(extract_workbook_entries(archives))
    if strict:
        require_readable(result.rejects)
    return IngestResult(
        **ReportFolder(archives.sparkSession, output).write_all(result._asdict())
    )


def quarantine_bad_files(
    archives: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Validate only: write and return the `rejects` table. With `strict`, raise on unreadable files after writing."""
    sheets = decode_sheets(extract_workbook_entries(archives), wanted=())
    rejects = ReportFolder(archives.sparkSession, output).write(
        "rejects", find_rejected_files(sheets)
    )
    if strict:
        require_readable(rejects)
    return rejects


def require_readable(rejects: DataFrame) -> None:
    """Raise InputError for the first unreadable file, if any. Files rejected for missing headers are ignored."""
    first_reject = (
        rejects.filter(F.col("reason") != MISSING_COLUMNS)
        .orderBy("archive_id", "member_no")
        .first()
    )
    if first_reject:
        location = " in ".join(
            filter(None, [first_reject.member_path, first_reject.archive_path])
        )
        raise InputError(f"{location} can't be read: {first_reject.detail}")


def extract_lines_and_levels(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned lines and, keyed by load order, the `bom_level` of each sheet row with a digits-only level."""
    sheets = materialize(
        decode_sheets(extract_workbook_entries(archives), (*BOM_HEADERS, LEVEL_HEADER)),
        "sheets",
    )
    cells = extract_sheet_cells(
        sheets.filter(has_header(LEVEL_HEADER)),
        ["component", "material", "description", "level"],
    )
    level_rows = cells.filter(
        F.col("level").rlike(r"\A[0-9]{1,9}\z")
    ).withColumnRenamed("member_no", "file_seq")
    return extract_archive_lines(sheets), level_rows.select(
        *LOAD_ORDER, F.col("level").cast("int").alias("bom_level")
    )


def extract_rewritten_lines(archives: DataFrame) -> DataFrame:
    """Extract lines from workbooks that legacy tooling rewrote with a header that normal ingestion skips.

    Their component codes are already extracted and a second pass would change some, so keys are only
    normalized. The rewrite stored empty descriptions as blank cells, so rows with a null description are kept.
    """
    headers = (COMPONENT_HEADER, REWRITTEN_MATERIAL_HEADER, DESCRIPTION_HEADER)
    sheets = decode_sheets(extract_workbook_entries(archives), headers)
    rewritten_sheets = sheets.filter(
        has_header(REWRITTEN_MATERIAL_HEADER) & ~has_header(MATERIAL_HEADER)
    )
    cells = extract_sheet_cells(
        rewritten_sheets, ["component", "material", "description"]
    )
    columns = {
        "file_seq": F.col("member_no"),
        "source_file": base_name(F.col("member_path")),
        "component": normalize_key(F.col("component")),
        "material": normalize_key(F.col("material")),
        "description": F.coalesce("description", F.lit("")),
    }
    return (
        cells.dropna(subset=["component", "material"])
        .withColumns(columns)
        .select(*LINES_SCHEMA.names)
    )
