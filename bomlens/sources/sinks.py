"""Write and read report tables as Parquet or CSV directories."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bomlens.errors import InputError
from bomlens.sources import filesystem
from bomlens.tasks import run_concurrently

FORMATS = ("parquet", "csv")

# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace and line breaks in values.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Sort keys in order of precedence. Columns missing from a table are skipped.
_SORT_COLUMNS = ("priority_rank", "line_no", "component", "material", "source_file")
# Holds an ownership marker for each table written here. Only marked tables may be overwritten.
_OWNED_TABLES = "_own_tables"


class ReportFolder:
    """An output directory with one subdirectory per table.

    A write overwrites a table previously written by this class. If anything else exists at the
    table's path, it is left untouched and the write fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        sort: bool = False,
    ) -> None:
        """If `sort` is true, each table is globally sorted before writing, at the cost of a shuffle."""
        if file_format not in FORMATS:
            raise InputError(
                f"the format must be one of {', '.join(FORMATS)}, not {file_format}"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self.sort = sort

    def names(self) -> list[str]:
        """Return the names of the tables written to this directory."""
        return filesystem.list_names(self.spark, f"{self.path}/{_OWNED_TABLES}")

    def location(self, name: str) -> str:
        """Validate a table name and return its path."""
        if not name.isidentifier():
            raise InputError(f"{name!r} is not a valid table name")
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        self._claim(name)
        if self.sort and (
            sort_cols := [column for column in _SORT_COLUMNS if column in df.columns]
        ):
            df = df.orderBy(*sort_cols)
        options = _CSV_DIALECT if self.file_format == "csv" else {}
        df.write.save(
            self.location(name), format=self.file_format, mode="overwrite", **options
        )
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables concurrently and return DataFrames backed by the written files, keyed by name."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table with an explicit schema. CSV files that don't match it cause an error."""
        reader = self.spark.read.schema(schema)
        if self.file_format == "parquet":
            return reader.parquet(self.location(name))
        # Nulls are written as empty fields and empty strings as "". Spark distinguishes them only if
        # `nullValue` is a sentinel that never appears in the data.
        strict_options = {
            "nullValue": uuid.uuid4().hex,
            "mode": "FAILFAST",
            "enforceSchema": False,
        }
        return reader.options(**_CSV_DIALECT, **strict_options).csv(
            self.location(name), multiLine=True
        )

    def _claim(self, name: str) -> None:
        table_path = self.location(name)
        marker_path = f"{self.path}/{_OWNED_TABLES}/{name}"
        if filesystem.exists(self.spark, table_path) and not filesystem.exists(
            self.spark, marker_path
        ):
            raise InputError(
                f"{table_path} exists and is not an earlier report, so it won't be replaced"
            )
        filesystem.make_folder(self.spark, marker_path)
