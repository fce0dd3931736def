"""Builders for small test inputs. All part numbers, text and corrupt files are synthetic."""

from __future__ import annotations

import io
import random
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bomlens import schemas
from bomlens.operators.clean import clean_lines
from bomlens.queries.dataset import TABLES
from bomlens.sources.critical import critical_ids

HEADERS = ["Component", "kmfg material", "Description / TITLE"]
HISTORY, DELIVERY = "Historical", "To_be_Added"

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_bom_rows(
    file_seq: int,
    name: str,
    cells: Iterable[Sequence],
    batch: int = 0,
    side: str = HISTORY,
) -> list[tuple]:
    """Build the raw lines of one workbook. Two-cell rows represent a workbook with no description column."""
    return [
        (
            file_seq,
            row_seq,
            batch,
            side,
            name,
            len(row) == 3,
            row[0],
            row[1],
            row[2] if len(row) == 3 else None,
        )
        for row_seq, row in enumerate(cells, start=2)
    ]


def make_clean_lines(spark: SparkSession, raw_rows: Iterable[Sequence]) -> DataFrame:
    return clean_lines(make_df(spark, raw_rows, schemas.RAW_LINES_SCHEMA))


def make_critical_ids(spark: SparkSession, *ids: str | None) -> DataFrame:
    return critical_ids(
        make_df(spark, [(item_id,) for item_id in ids], schemas.CRITICAL_LIST_SCHEMA)
    )


def make_basket_rows(
    baskets: Iterable[Iterable[str]], start: int = 0, **kwargs
) -> list[tuple]:
    """Build raw lines with one workbook per basket. Each item becomes a component with material "M"."""
    return [
        row
        for file_seq, basket in enumerate(baskets, start)
        for row in make_bom_rows(
            file_seq, f"F{file_seq}", [(item, "M") for item in basket], **kwargs
        )
    ]


def make_zip(
    entries: Iterable[tuple[str, bytes | str]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive, allowing duplicate paths."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        warnings.simplefilter("ignore")
        for path, content in entries:
            archive.writestr(path, content)
    return buffer.getvalue()


def make_workbook_from_xml(
    sheet_data: str, shared_strings: str = "", styles: str = ""
) -> bytes:
    """Build a workbook whose first worksheet contains `sheet_data` but is stored after a decoy second worksheet."""

    def build_rels_xml(targets: Mapping[str, tuple[str, str]]) -> str:
        elements = [
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        ]
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(elements)}</Relationships>'

    def build_sheet_xml(data: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'

    sheets_xml = '<sheet name="BOM" sheetId="2" r:id="b"/><sheet name="Old" sheetId="1" r:id="a"/>'
    workbook_rels = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "c": ("sharedStrings", "sharedStrings.xml"),
        "d": ("styles", "styles.xml"),
    }
    return make_zip(
        [
            (
                "_rels/.rels",
                build_rels_xml({"r": ("officeDocument", "xl/workbook.xml")}),
            ),
            (
                "xl/workbook.xml",
                f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
            ),
            ("xl/_rels/workbook.xml.rels", build_rels_xml(workbook_rels)),
            (
                "xl/worksheets/sheet1.xml",
                build_sheet_xml(rows_to_xml([HEADERS, ["KM0", "DECOY", "decoy"]])),
            ),
            ("xl/worksheets/sheet2.xml", build_sheet_xml(sheet_data)),
            (
                "xl/sharedStrings.xml",
                f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
            ),
            *[
                (
                    "xl/styles.xml",
                    f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles}</styleSheet>',
                )
            ]
            * bool(styles),
        ]
    )


def rows_to_xml(rows: Iterable[Sequence]) -> str:
    """Serialize rows to worksheet XML with inline strings and numbers. Cells set to None are omitted."""

    def cell_to_xml(address: str, value: str | float) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            cell_to_xml(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )


def make_workbook(*rows: Sequence) -> bytes:
    return make_workbook_from_xml(rows_to_xml(rows))


def make_edge_case_archives() -> list[tuple]:
    """Build archive rows covering edge cases such as corrupt, empty and duplicate files."""
    valid_xlsx = make_workbook(
        HEADERS,
        ["KM1G01/A", " steel", "Bolt"],
        ["km1g01", 40517.0, "Nut"],
        ["KM2", "N/A", "Gap"],
    )
    history_zip = make_zip(
        [
            ("a/", b""),
            ("a/B.xlsx", valid_xlsx),
            (
                "a/B.xlsx",
                make_workbook(
                    ["kmfg material", "Component"],
                    ["alu", "KM1"],
                    ["alu", "KM1"],
                    [" ", "/x"],
                ),
            ),
            ("__MACOSX/a/._B.xlsx", valid_xlsx),
            ("C.XLSX", valid_xlsx),
            ("~$B.xlsx", b"locked"),
            (
                "old.xlsx",
                make_workbook(
                    ["Component", "Material", HEADERS[2]],
                    ["KM1G01/a ", "zinc"],
                    ["KM9", None, "x"],
                ),
            ),
            ("blank.xlsx", make_workbook()),
            ("bare.xlsx", make_workbook(HEADERS)),
            (
                "half.xlsx",
                make_workbook_from_xml(
                    rows_to_xml([HEADERS, ["KM5", "tin", "Lost"]]) + "<row>"
                ),
            ),
        ]
    )
    delivery_zip = make_zip(
        [
            ("B.xlsx", valid_xlsx),
            ("Tür, 2.xlsx", make_workbook(HEADERS, ["KM7", "straße", 'Say "hi"\n'])),
        ]
    )
    return [
        (4, 0, HISTORY, "in/boms.zip", history_zip[:90]),
        (5, 0, HISTORY, "in/boms.zip", history_zip),
        (1, 3, "Legacy", "in/again.zip", history_zip),
        (2, 3, HISTORY, "in/none.zip", make_zip([])),
        (3, 3, DELIVERY, "in/boms.zip", delivery_zip),
        (6, 4, DELIVERY, "in/void.zip", b""),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with blanks, duplicates, file names shared across source types, and mixed-source batches."""
    rng = random.Random(7)
    components = ["KM1G01/A", "x-KM1", "km1g01/a", "KM２", "/x", "  ", "a_1"]
    components += ["A", "A__B", "\u00a0bx-7 /rev", "\U0001f529"]
    materials = [" steel\t", "STEEL", "cu_zn", "B__C", "C", "", "N/A"]
    materials += ["straße", "\u200bzinc", "Ａ", "\U0001f600", "007"]
    descriptions = [
        "",
        "Bolt",
        'say "hi", \\ ok\r\n',
        " padded ",
        "x" * 5000,
        "Plate 2",
    ]
    file_names = [f"B{i}.xlsx" for i in range(70)] + ["b9.xlsx", "Tür, 2.xlsx", ""]
    batches = [-2, 0, 3, 4, 9]
    kits = [[(f"KM{kit}0{part}", "alu") for part in range(3)] for kit in range(3, 9)]

    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    lines, members = [], []
    for file_seq in rng.sample(range(-5, 10**12, 10**9), 170):
        file_name = (
            rng.choice(file_names) if rng.random() < 0.5 else f"U{file_seq}.xlsx"
        )
        batch = rng.choice(batches)
        source_type = rng.choice([HISTORY, HISTORY, HISTORY, "Legacy", DELIVERY])
        pairs = [
            (rng.choice(components), rng.choice(materials))
            for _ in range(rng.randrange(1, 6))
        ]
        pairs += [("KM414", "zinc")] * rng.randrange(4) + [
            (f"P{rng.randrange(200)}", f"cut {rng.randrange(60)}")
        ]
        for kit, probability in zip(kits, [0.5, 0.2, 0.08, 0.03, 0.03, 0.03]):
            pairs += kit * (rng.random() < probability)
        has_description = rng.random() < 0.8
        cells = [
            (
                *map(maybe_null, pair),
                *[maybe_null(rng.choice(descriptions))] * has_description,
            )
            for pair in pairs
        ]
        lines += make_bom_rows(file_seq, file_name, cells, batch, source_type)
        if rng.random() < 0.9:
            saved_at = maybe_null(
                datetime(
                    rng.choice([1980, 2017, 2018]),
                    rng.choice([1, 10]),
                    rng.choice([1, 15]),
                )
            )
            headers = rng.choice(
                [
                    HEADERS,
                    HEADERS[:2] * 2,
                    [None, "Component ", "KMFG material"],
                    [],
                    None,
                ]
            )
            folder = rng.choice(["", "a/", "a/b/", "__MACOSX/"])
            members.append(
                (
                    file_seq,
                    batch,
                    f"z{batch % 2}.zip",
                    folder + file_name,
                    saved_at,
                    headers,
                )
            )
    lines += make_bom_rows(
        1, "dropped.xlsx", [("KM1", None)], batch=-7
    ) + make_bom_rows(2, "dropped.xlsx", [(None, "x")], batch=5)
    lines += make_bom_rows(
        4,
        "typos.xlsx",
        [("km414g01", "zinc"), ("KM300", "a-lu\u200b"), ("KM300", "tin")],
        9,
        DELIVERY,
    )
    members.append((3, 0, "z0.zip", "folder/", None, None))
    rng.shuffle(lines)

    critical_rows = [["x", " km300", "KM1"], ["y", 7.0], ["z", "NULL"], [None, "KM300"]]
    critical_xlsx = make_workbook(["Reason", "ItemID", "ItemID"], *critical_rows)
    return {
        "bom_lines": lines,
        "bom_members": members,
        "bom_archives": make_edge_case_archives(),
        "loose_workbooks": [
            (
                1,
                0,
                "a/B.xlsx",
                make_workbook(
                    HEADERS,
                    ["KM1", None, None],
                    [None, None, None],
                    [None, "nan", "only text"],
                ),
            ),
            (2, 0, "a/B.xlsx", b""),
            (3, 0, "B.XLSX", make_workbook(HEADERS, ["KM1", "tin", "x"])),
        ],
        "critical_list": [
            (" km414 ",),
            ("KM414",),
            (None,),
            ("  ",),
            ("KM300G01",),
            ("bx-7/a",),
            ("unused",),
        ],
        "critical_workbook": [
            ("list.bin", critical_xlsx),
            ("broken.xlsx", b"PK"),
            ("other.xlsx", make_workbook(["Id"], ["KM1"])),
        ],
        "deliveries": [
            (9, datetime(2019, 1, 1)),
            (0, datetime(2017, 10, 15)),
            (3, datetime(2018, 1, 15, 23, 59)),
        ],
        "lineitem": [
            (
                rng.randrange(40),
                maybe_null(rng.randrange(-1, 5)),
                maybe_null(rng.randrange(3)),
            )
            for _ in range(300)
        ],
        "bom_outcomes": [
            (
                file_seq,
                *(maybe_null(datetime(2019, 1, rng.randint(1, 2))) for _ in "ab"),
                maybe_null(rng.sample(raw_ids, 3)),
            )
            for raw_ids in [[*components, "km414g01", "KM300", None, "see mail"]]
            for file_seq, *_ in members
        ],
    }
