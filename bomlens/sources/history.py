"""The history table of cleaned lines, and the policies for merging a delivery into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bomlens.errors import InputError
from bomlens.operators.classify import find_novel_lines
from bomlens.operators.numbering import number_lines_per_file
from bomlens.schemas import LINES_SCHEMA, LONG, schema_of
from bomlens.sources.journal import Journal

ABSORB_ALL, ABSORB_NOVEL = "all", "novel"
MERGE_POLICIES = (ABSORB_ALL, ABSORB_NOVEL)

_NUMBERED_LINES_SCHEMA = schema_of(
    **{field.name: field.dataType for field in LINES_SCHEMA}, line_no=LONG
)


def require_policy(policy: str) -> None:
    """Raise an InputError if `policy` is not a supported merge policy."""
    if policy not in MERGE_POLICIES:
        raise InputError(
            f"the absorb policy must be one of {', '.join(MERGE_POLICIES)}, not {policy}"
        )


class History(Journal):
    """A journal of cleaned lines with one part per delivery. Lines are stored as is and never cleaned again."""

    def __init__(self, spark: SparkSession, path: str, numbered: bool = False) -> None:
        """If `numbered` is true, the schema includes the `line_no` column added by snapshots."""
        super().__init__(
            spark, path, _NUMBERED_LINES_SCHEMA if numbered else LINES_SCHEMA
        )

    def absorb(
        self, delivery_name: str, lines_df: DataFrame, policy: str = ABSORB_ALL
    ) -> DataFrame:
        """Append a delivery idempotently and return the rows stored for it.

        ABSORB_ALL appends every line. ABSORB_NOVEL appends only lines whose pair is not yet in the
        history, which keeps the table small but never increases the counts of known pairs.
        """
        require_policy(policy)
        if policy == ABSORB_NOVEL:
            lines_df = find_novel_lines(lines_df, self.read(before=delivery_name))
        return self.append(delivery_name, lines_df)


def save_snapshot(lines_df: DataFrame, path: str) -> None:
    """Save lines as a new history at `path`, grouped by file and numbered within each file.

    This also compacts a history with many parts. Multiple BOMs share a Parquet file to avoid small
    files, and very large BOMs are split across tasks.
    """
    snapshot = History(lines_df.sparkSession, path, numbered=True)
    if snapshot.names():
        raise InputError(
            f"{path} already holds a history; a snapshot needs a new place"
        )
    snapshot.append("snapshot", number_lines_per_file(lines_df))
