"""Read the input tables from a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bomlens import schemas
from bomlens.operators.clean import clean_lines, split_sides
from bomlens.sources.critical import critical_ids
from bomlens.sources.tables import read_table

TABLES = {
    "bom_lines": schemas.RAW_LINES_SCHEMA,
    "bom_members": schemas.MEMBERS_SCHEMA,
    "bom_archives": schemas.ARCHIVES_SCHEMA,
    "loose_workbooks": schemas.LOOSE_WORKBOOKS_SCHEMA,
    "critical_list": schemas.CRITICAL_LIST_SCHEMA,
    "critical_workbook": schemas.CRITICAL_WORKBOOK_SCHEMA,
    "deliveries": schemas.DELIVERIES_SCHEMA,
    "bom_outcomes": schemas.OUTCOMES_SCHEMA,
    "lineitem": schemas.PURCHASES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """A data folder that stores each required table from TABLES as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table and validate it against its schema."""
        return read_table(self.spark, self.path(name), TABLES[name])

    def lines(self) -> DataFrame:
        """Return the cleaned historical and incoming lines."""
        return clean_lines(self.table("bom_lines"))

    def basket_lines(self) -> tuple[DataFrame, DataFrame]:
        """Return the (history, delivery) lines for rule mining, including lines without a description."""
        return split_sides(
            clean_lines(self.table("bom_lines"), require_description=False)
        )

    def critical(self) -> DataFrame:
        """Return the normalized ids from the critical list."""
        return critical_ids(self.table("critical_list"))
