"""Brute-force reference implementations that share no code with the library."""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations
from pathlib import Path
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import duckdb
import pyarrow.parquet as pq
from pandas.io.parsers.readers import STR_NA_VALUES
from pyspark.sql import DataFrame

from bomlens.queries.sql import load_statement, with_shared_ctes
from tests.builders import HEADERS


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats to 11 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.11g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def select(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a query that may reference the shared CTEs, such as `lines` and `pairs`."""
    return run_sql(data_dir, with_shared_ctes(sql))[1]


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query_name: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, load_statement(query_name))
    assert actual_df.columns == expected_columns
    assert to_multiset(actual_df) == to_multiset(expected_rows)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def tidy(text: str) -> str:
    return text.strip().upper()


def component(text: str) -> str:
    codes = re.findall(r"KM\d+", text)
    return codes[0] if codes else tidy(text.partition("/")[0])


def count_itemsets(baskets: Iterable[Iterable[str]], max_size: int) -> Counter:
    """Count the baskets containing each sorted itemset of up to `max_size` items."""
    sizes = range(1, max_size + 1)
    return Counter(
        itemset
        for items in baskets
        for size in sizes
        for itemset in combinations(sorted(set(items)), size)
    )


class Sheet(NamedTuple):
    columns: dict[str, str]
    rows: dict[int, dict[str, str]]

    def cells(self, headers: Iterable[str]) -> Iterator[tuple]:
        """Yield each row's number and its values for `headers`, skipping rows where all of them are null."""
        for row_number, row in self.rows.items():
            values = [row.get(self.columns.get(header), "") for header in headers]
            if set(values) - STR_NA_VALUES:
                yield (
                    row_number,
                    *[None if text in STR_NA_VALUES else text for text in values],
                )

    def lacks(self) -> list[str]:
        return [header for header in HEADERS[:2] if header not in self.columns]


def read_sheet(content: bytes) -> Sheet | None:
    """Read the first worksheet with a DOM parser, or return None if `content` is not a valid workbook."""

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    try:
        package = zipfile.ZipFile(io.BytesIO(content))

        def find_nodes(part: str, tag: str) -> list:
            return minidom.parseString(package.read(part)).getElementsByTagName(tag)

        sheet_rel_id = find_nodes("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
        relationships = find_nodes("xl/_rels/workbook.xml.rels", "Relationship")
        target = next(
            rel.getAttribute("Target")
            for rel in relationships
            if rel.getAttribute("Id") == sheet_rel_id
        )
        shared_strings = (
            find_nodes("xl/sharedStrings.xml", "si")
            if "xl/sharedStrings.xml" in package.namelist()
            else []
        )
        cells = find_nodes("xl/" + target.removeprefix("/xl/"), "c")
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None
    cell_readers = {
        "s": lambda cell: get_text(shared_strings[int(get_text(cell, "v"))], "t"),
        "inlineStr": lambda cell: get_text(cell, "t"),
        "str": lambda cell: get_text(cell, "v"),
        "e": lambda cell: "",
        "": lambda cell: get_text(cell, "v").removesuffix(".0"),
    }
    rows = {1: {}}
    for cell in cells:
        column, row_number = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        rows.setdefault(int(row_number), {})[column] = cell_readers[
            cell.getAttribute("t")
        ](cell)
    return Sheet(
        {header: column for column, header in reversed(rows.pop(1).items())}, rows
    )


def is_workbook_path(path: str) -> bool:
    return re.fullmatch(r"(?!.*__MACOSX).*\.xlsx", path, re.DOTALL) is not None


def entries(archive: dict) -> list[tuple[int, str, bytes]] | None:
    """Return the number, path and content of each entry, or None if the archive is unreadable."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
    except zipfile.BadZipFile:
        return None
    return [
        (member_no, info.filename, zip_file.read(info))
        for member_no, info in enumerate(zip_file.infolist(), 1)
    ]


def iter_archived_sheets(
    data_dir: str,
) -> Iterator[tuple[dict, int, str, Sheet | None]]:
    """Yield the archive, entry number, path and first worksheet of each archived workbook, in load order."""
    for archive in sorted(
        read_table_rows(data_dir, "bom_archives"),
        key=lambda a: (a["batch_seq"], a["archive_id"]),
    ):
        for member_no, path, content in entries(archive) or []:
            if is_workbook_path(path):
                yield archive, member_no, path, read_sheet(content)


def build_raw_lines(
    sheets: Iterable[tuple[dict, int, str, Sheet | None]],
) -> list[tuple]:
    """Flatten archived sheets into raw lines, with `file_seq = 1000 * archive_id + member_no`."""
    return [
        (
            1000 * archive["archive_id"] + member_no,
            row_seq,
            archive["batch_seq"],
            archive["source_type"],
            path.split("/")[-1],
            HEADERS[2] in sheet.columns,
            *cells,
        )
        for archive, member_no, path, sheet in sheets
        if sheet and not sheet.lacks()
        for row_seq, *cells in sheet.cells(HEADERS)
    ]


def read_critical_ids(data_dir: str) -> list[str]:
    """Return the values of the `ItemID` column in the critical workbooks."""
    sheets = [
        read_sheet(row["content"])
        for row in read_table_rows(data_dir, "critical_workbook")
    ]
    return [
        item_id for sheet in sheets if sheet for _, item_id in sheet.cells(["ItemID"])
    ]
