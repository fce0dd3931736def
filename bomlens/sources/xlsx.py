"""Read cell values as strings from the first worksheet of an .xlsx workbook."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from functools import partial
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from bomlens.sources.cell_values import date_text, is_date_format, number_text

# Maps a style index to a formatter for numeric cells. Unlisted styles are formatted as plain numbers.
_Styles = Mapping[str, Callable[[str], str]]


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each stored row's number and its non-empty cells keyed by column number, both 1-based.

    Formulas return their cached values, dates are formatted like "2024-03-05 00:00:00", and error cells are skipped.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        sheet_path, shared_strings, styles = _open_workbook(package)
        row_number = 0
        for row in _iter_elements(package, sheet_path, "row"):
            row_number = int(row.get("r", row_number + 1))
            if not 0 < row_number < 2**31:
                raise ValueError(f"there is no row {row_number}")
            namespace = row.tag.removesuffix("row")
            cells, column = {}, 0
            for cell in row.findall(namespace + "c"):
                column = _column_number(cell.get("r", "")) or column + 1
                if text := _cell_text(cell, namespace, shared_strings, styles):
                    cells[column] = text
            yield row_number, cells


def _open_workbook(package: zipfile.ZipFile) -> tuple[str, list[str], _Styles]:
    """Return the path of the first worksheet in tab order, the shared strings, and the styles."""
    book_part = dict(_links(package, "").values())["officeDocument"]
    book = ElementTree.fromstring(package.read(book_part))
    relationships = _links(package, book_part)
    parts = dict(relationships.values())
    items = (
        _iter_elements(package, parts["sharedStrings"], "si")
        if "sharedStrings" in parts
        else []
    )
    shared_strings = [_rich_text(item) for item in items]
    styles = (
        _date_styles(book, package.read(parts["styles"]))
        if parts.get("styles") in package.namelist()
        else {}
    )
    for sheet in book.iterfind("{*}sheets/{*}sheet"):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        rel_type, part = relationships[attributes["id"]]
        if rel_type == "worksheet":
            return part, shared_strings, styles
    raise ValueError("the workbook has no worksheet")


def _date_styles(book: Element, styles_xml: bytes) -> _Styles:
    from_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in book.iterfind("{*}workbookPr")
    )
    stylesheet = ElementTree.fromstring(styles_xml)
    codes = {
        fmt.get("numFmtId"): fmt.get("formatCode")
        for fmt in stylesheet.iterfind("{*}numFmts/{*}numFmt")
    }
    format_ids = [
        style.get("numFmtId", "0") for style in stylesheet.iterfind("{*}cellXfs/{*}xf")
    ]
    date_style_ids = [
        str(index)
        for index, key in enumerate(format_ids)
        if is_date_format(int(key), codes.get(key))
    ]
    return dict.fromkeys(date_style_ids, partial(date_text, from_1904=from_1904))


def _links(package: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as (type, target path) tuples, keyed by relationship ID."""
    directory, name = posixpath.split(part)
    relationships = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(directory, "_rels", name + ".rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = (
            posixpath.basename(rel.attrib["Type"]),
            target,
        )
    return relationships


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag_name: str
) -> Iterator[Element]:
    """Stream the elements with the given local tag name, clearing each after use to free memory."""
    suffix = "}" + tag_name
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    return number


def _rich_text(item: Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic guides."""
    fragments = []
    for child in item:
        if child.tag.endswith("}t"):
            fragments.append(child.text or "")
        elif child.tag.endswith("}r"):
            fragments.append(child.findtext("{*}t", ""))
    return "".join(fragments)


def _cell_text(
    cell: Element, namespace: str, shared_strings: list[str], styles: _Styles
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_rich_text, cell.findall(namespace + "is")))
    value = cell.findtext(namespace + "v")
    if not value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return str(value in ("1", "true"))
    if cell_type == "d" and "-" in value:
        return str(datetime.fromisoformat(value.removesuffix("Z")))
    return (
        styles.get(cell.get("s", "0"), number_text)(value)
        if cell_type == "n"
        else value
    )
