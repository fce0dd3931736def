"""Preview association rules by mining the first few historical workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from bomlens.functions.labels import is_incoming
from bomlens.functions.members import is_workbook_path
from bomlens.jobs.ingest import decode_entries, require_readable
from bomlens.operators.rules import mine_pair_rules, to_short_form
from bomlens.settings import (
    HISTORY_RULE_THRESHOLDS,
    QUICK_RULE_FILES,
    RuleThresholds,
    require_file_limit,
)
from bomlens.sources.archives import scan_archives
from bomlens.sources.sinks import ReportFolder
from bomlens.sources.workbooks import extract_workbook_entries
from bomlens.workspace import releasing_working_tables

_ARCHIVE_ORDER = ("batch_seq", "archive_id")
_ENTRY_ORDER = (*_ARCHIVE_ORDER, "member_no")
_GROWTH_FACTOR = 4


def limit_workbook_entries(archives: DataFrame, max_files: int | None) -> DataFrame:
    """Return `extract_workbook_entries` rows through the first `max_files` workbooks in load order, or all if None.

    Workbooks are selected by path only, so invalid ones count toward the limit. Archives are sorted by ID
    without reading their content, and the number scanned grows until it covers the last required workbook.
    """
    if max_files is None:
        return extract_workbook_entries(archives)
    archive_limit = max_files
    while True:
        archive_keys = (
            archives.select(*_ARCHIVE_ORDER)
            .orderBy(*_ARCHIVE_ORDER)
            .limit(archive_limit)
        )
        key_count, max_key = archive_keys.agg(
            F.count("*"), F.max(F.struct(*_ARCHIVE_ORDER))
        ).first()
        listing = scan_archives(
            _filter_archives_up_to(archives, max_key) if key_count else archives,
            unpack_suffix=None,
        )
        workbooks = listing.filter(is_workbook_path(F.col("member_path"))).select(
            *_ENTRY_ORDER
        )
        if last_entry := workbooks.orderBy(*_ENTRY_ORDER).offset(max_files - 1).first():
            entries = extract_workbook_entries(
                _filter_archives_up_to(archives, last_entry)
            )
            return entries.filter(
                F.array(*_ENTRY_ORDER) <= F.lit(list(last_entry)).cast("array<bigint>")
            )
        if key_count < archive_limit:
            return extract_workbook_entries(archives)
        archive_limit *= _GROWTH_FACTOR


def _filter_archives_up_to(archives: DataFrame, max_key: Row) -> DataFrame:
    """Filter to archives at or before `max_key`.

    Unlike a struct comparison, column comparisons allow predicate pushdown, so the scan can skip later row groups.
    """
    batch_seq, archive_id = map(F.col, _ARCHIVE_ORDER)
    return archives.filter(
        (batch_seq < max_key.batch_seq)
        | (batch_seq == max_key.batch_seq) & (archive_id <= max_key.archive_id)
    )


@releasing_working_tables()
def quick_rules(
    archives: DataFrame,
    reports: ReportFolder,
    max_files: int | None = QUICK_RULE_FILES,
    limits: RuleThresholds = HISTORY_RULE_THRESHOLDS,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Write `historical_rules_report` and `rejects` for the selected workbooks, and return both stored tables."""
    require_file_limit(max_files)
    entries = limit_workbook_entries(archives.filter(~is_incoming()), max_files)
    lines, rejects = decode_entries(entries, require_description=False)
    if strict:
        require_readable(rejects)
    rules = to_short_form(mine_pair_rules(lines, limits))
    return reports.write_all({"historical_rules_report": rules, "rejects": rejects})
