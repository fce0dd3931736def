"""Load the manually maintained list of critical components."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.functions.keys import normalize_key
from bomlens.functions.members import has_header
from bomlens.sources.sinks import ReportFolder
from bomlens.sources.workbooks import (
    MISSING_COLUMNS,
    UNREADABLE_WORKBOOK,
    decode_sheets,
    extract_sheet_cells,
)
from bomlens.workspace import materialize

ID_HEADER = "ItemID"

_log = logging.getLogger(__name__)


def critical_ids(df: DataFrame, id_col: str = "item_id_raw") -> DataFrame:
    """Normalize and deduplicate IDs, returning `item_id` and its occurrence count, `times_listed`.

    No drawing code is extracted, so a listed "KM400G01" doesn't match the component "KM400".
    """
    return (
        df.filter(F.col(id_col).isNotNull())
        .groupBy(normalize_key(F.col(id_col)).alias("item_id"))
        .agg(F.count("*").alias("times_listed"))
    )


def load_critical_items(
    workbooks: DataFrame,
    id_header: str = ID_HEADER,
    strict: bool = False,
    reports: ReportFolder | None = None,
) -> DataFrame:
    """Load the `id_header` column from workbooks (`file_path`, `content`) and apply `critical_ids`.

    Workbooks that are unreadable or lack the column are skipped. Because this leaves components unflagged,
    each is logged as a warning and written to the `critical_rejects` table in `reports`, if provided.
    With `strict`, the first rejected workbook raises an InputError instead.
    """
    sheets = materialize(
        decode_sheets(workbooks.select("file_path", "content"), [id_header]), "critical"
    )
    rejects = sheets.filter((F.col("chunk_no") == 0) & ~has_header(id_header)).select(
        "file_path",
        F.when(F.isnull("headers"), UNREADABLE_WORKBOOK)
        .otherwise(MISSING_COLUMNS)
        .alias("reason"),
        F.coalesce("sheet_error", F.lit(f"no column {id_header}")).alias("detail"),
    )
    for reject in rejects.toLocalIterator():
        message = (
            f"a critical workbook can't be used; {reject.file_path}: {reject.detail}"
        )
        if strict:
            raise InputError(message)
        _log.warning(message)
    if reports:
        reports.write("critical_rejects", rejects)
    return critical_ids(extract_sheet_cells(sheets, ["item_id_raw"]))
