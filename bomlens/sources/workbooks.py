"""Parse workbook bytes into raw BOM rows.

Python code only extracts the requested cells from each workbook. Workbook filtering, null handling
and file rejection are done with DataFrame operations on the decoded sheets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from bomlens.functions.members import (
    BOM_HEADERS,
    DESCRIPTION_HEADER,
    base_name,
    has_bom_headers,
    has_header,
    is_workbook_path,
    missing_headers,
)
from bomlens.schemas import LONG, TEXT, schema_of
from bomlens.sources.archives import WHOLE_ARCHIVE, scan_archives
from bomlens.sources.decoding import DECODE_ERRORS, format_error, expand_rows
from bomlens.sources.files import read_files
from bomlens.sources.filesystem import list_files
from bomlens.sources.xlsx import iter_first_sheet_rows

# Strings that spreadsheet exports use for missing values.
NULL_TEXTS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Reason codes for rejected files.
UNREADABLE_ARCHIVE = "unreadable_archive"
UNREADABLE_WORKBOOK = "unreadable_workbook"
MISSING_COLUMNS = "missing_columns"

REJECTS_SCHEMA = schema_of(
    archive_id=LONG,
    archive_path=TEXT,
    member_no=LONG,
    member_path=TEXT,
    reason=TEXT,
    missing_headers=TEXT,
    detail=TEXT,
)

_CHUNK_ROWS = 256
_CHUNK_SCHEMA = schema_of(
    chunk_no=LONG,
    headers=ArrayType(TEXT),
    sheet_rows=ArrayType(schema_of(row_seq=LONG, cells=ArrayType(TEXT))),
    sheet_error=TEXT,
)


class _Chunk(NamedTuple):
    chunk_no: int
    headers: list[str] | None
    sheet_rows: list[tuple[int, list[str | None]]]
    sheet_error: str | None = None


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of standalone workbooks as binary rows, numbered in path order."""
    files_df = read_files(spark, list_files(spark, path, "*.xlsx"))
    return files_df.selectExpr("file_no AS workbook_id", "path AS file_path", "content")


def decode_sheets(
    workbooks_df: DataFrame, wanted: Sequence[str] = BOM_HEADERS
) -> DataFrame:
    """Replace `content` with the first worksheet's `headers` and its `sheet_rows` for the `wanted` columns.

    Long sheets are split into chunks; every workbook has a chunk with `chunk_no` 0. A workbook with
    any decoding error has null headers, no rows and a `sheet_error`.
    """
    decode = partial(_iter_chunks, tuple(wanted))
    return expand_rows(
        workbooks_df,
        ["content"],
        decode,
        _CHUNK_SCHEMA,
        weigh=lambda chunk: 1024 * (1 + len(chunk.sheet_rows)),
    )


def extract_workbook_entries(archives_df: DataFrame) -> DataFrame:
    """Return one row per archived workbook, plus one row per unreadable archive.

    Entries are repartitioned to avoid skew: decoding costs far more than decompression, and a single
    archive may hold much of the data.
    """
    entries_df = scan_archives(archives_df, unpack_suffix=".xlsx")
    filtered_df = entries_df.filter(
        is_workbook_path(F.col("member_path")) | (F.col("member_no") == WHOLE_ARCHIVE)
    )
    return filtered_df.repartition("archive_id", "member_no")


def extract_sheet_cells(
    df: DataFrame, col_names: Sequence[str], null_values: Sequence[str] = NULL_TEXTS
) -> DataFrame:
    """Explode decoded sheets into rows with `row_seq` and cell values in `col_names`, dropping all-null rows."""

    def get_cell_value(index: int) -> Column:
        text = F.col("cells")[index]
        return F.when(~text.isin(*null_values), text)

    return (
        df.select("*", F.inline("sheet_rows"))
        .withColumns(
            {name: get_cell_value(index) for index, name in enumerate(col_names)}
        )
        .filter(F.coalesce(*col_names).isNotNull())
        .drop("cells", *_CHUNK_SCHEMA.names)
    )


def extract_bom_rows(
    sheets_df: DataFrame, path_column: str, null_values: Sequence[str] = NULL_TEXTS
) -> DataFrame:
    """Return raw rows from sheets that have both required headers, tagged with the source file name."""
    valid_df = sheets_df.filter(has_bom_headers()).withColumns(
        {
            "source_file": base_name(F.col(path_column)),
            "has_description": has_header(DESCRIPTION_HEADER),
        }
    )
    return extract_sheet_cells(
        valid_df, ["component_raw", "material_raw", "description_raw"], null_values
    )


def read_bom_sheets(
    workbooks_df: DataFrame, null_values: Sequence[str] = NULL_TEXTS
) -> DataFrame:
    """Return raw rows from standalone workbooks (`workbook_id`, `file_path`, `content`), skipping invalid files."""
    filtered_df = workbooks_df.filter(is_workbook_path(F.col("file_path"))).repartition(
        "workbook_id"
    )
    return extract_bom_rows(decode_sheets(filtered_df), "file_path", null_values)


def find_rejected_files(sheets_df: DataFrame) -> DataFrame:
    """Return one row per rejected archive or archived workbook, with the rejection reason."""
    is_missing_columns = F.col("headers").isNotNull()
    reason = (
        F.when(F.col("member_no") == WHOLE_ARCHIVE, UNREADABLE_ARCHIVE)
        .when(is_missing_columns, MISSING_COLUMNS)
        .otherwise(UNREADABLE_WORKBOOK)
    )
    headers_found = F.format_string("row 1 holds [%s]", F.array_join("headers", ", "))
    return sheets_df.filter((F.col("chunk_no") == 0) & ~has_bom_headers()).select(
        "archive_id",
        "archive_path",
        "member_no",
        "member_path",
        reason.alias("reason"),
        F.when(is_missing_columns, missing_headers()).alias("missing_headers"),
        F.coalesce("zip_error", "sheet_error", headers_found).alias("detail"),
    )


def _iter_chunks(wanted: tuple[str, ...], content: bytes | None) -> Iterator[_Chunk]:
    headers, columns, rows = [], [], []
    try:
        for row_number, cells in iter_first_sheet_rows(content or b""):
            if row_number == 1:
                headers = [cells[column] for column in sorted(cells)]
                first_column_by_header = {
                    cells[column]: column for column in sorted(cells, reverse=True)
                }
                columns = [first_column_by_header.get(header) for header in wanted]
            elif any(values := [cells.get(column) for column in columns]):
                rows.append((row_number, values))
    except (*DECODE_ERRORS, OSError) as error:
        yield _Chunk(0, None, [], format_error(error))
        return
    for chunk_no, start in enumerate(range(0, max(len(rows), 1), _CHUNK_ROWS)):
        yield _Chunk(chunk_no, headers, rows[start : start + _CHUNK_ROWS])
