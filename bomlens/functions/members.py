"""Path and header checks that identify BOM workbooks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column headers of BOM workbooks, exactly as exported.
COMPONENT_HEADER = "Component"
MATERIAL_HEADER = "kmfg material"
DESCRIPTION_HEADER = "Description / TITLE"
LEVEL_HEADER = "Level"
# Material header in workbooks that legacy tooling wrote back to the history.
REWRITTEN_MATERIAL_HEADER = "Material"

REQUIRED_HEADERS = (COMPONENT_HEADER, MATERIAL_HEADER)
BOM_HEADERS = (*REQUIRED_HEADERS, DESCRIPTION_HEADER)


def is_workbook_path(path: Column) -> Column:
    """Check whether a path is a workbook, excluding the resource forks that macOS adds to ZIP files."""
    return path.endswith(".xlsx") & ~path.contains("__MACOSX")


def base_name(path: Column) -> Column:
    """Return the file name after the last slash, which identifies the BOM."""
    return F.substring_index(path, "/", -1)


def has_header(header: str) -> Column:
    """Check whether the `headers` column contains this exact header. False if there is no header row."""
    return F.coalesce(F.array_contains("headers", header), F.lit(False))


def has_bom_headers() -> Column:
    """Check whether the `headers` column contains both required headers."""
    return has_header(COMPONENT_HEADER) & has_header(MATERIAL_HEADER)


def missing_headers() -> Column:
    """Return the required headers missing from the `headers` column as a comma-separated string."""
    return F.concat_ws(
        ", ", *[F.when(~has_header(header), header) for header in REQUIRED_HEADERS]
    )
