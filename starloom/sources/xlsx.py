"""A reader for a single worksheet across multiple XLSX workbooks.

Spark distributes the workbooks across tasks, and each task streams their rows. The format
allows about a million rows per sheet, which bounds the work per workbook.
"""

import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession

from starloom.session import register_pickle_by_value
from starloom.sources.whole_files import column_name, infer_columns, read_records

register_pickle_by_value(__name__)

_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")


def read_xlsx(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, *, sheet: str
) -> DataFrame:
    """Read the named sheet from a workbook or folder of workbooks as string columns, plus ``src_order``.

    The first row is the header, and its names are standardised. If ``columns`` is omitted, the union
    of all workbooks' columns is read. Missing cells and columns are null. Numbers are read as ``7`` or
    ``60.39`` regardless of display format, and booleans as ``True`` and ``False``. A corrupt
    workbook, or one without the sheet, fails the read.
    """
    if columns is None:
        columns = infer_columns(
            spark,
            path,
            lambda stream: _read_header(_iter_rows(zipfile.ZipFile(stream), sheet)),
        )
    return read_records(
        spark, path, columns, partial(_iter_records, sheet=sheet, columns=list(columns))
    )


def _iter_records(
    stream: BinaryIO, sheet: str, columns: list[str]
) -> Iterator[list[str | None]]:
    rows = _iter_rows(zipfile.ZipFile(stream), sheet)
    column_numbers = list(map(_read_header(rows).get, columns))
    return (list(map(row.get, column_numbers)) for row in rows)


def _read_header(rows: Iterator[dict[int, str]]) -> dict[str, int]:
    return {
        column_name(raw_name): column_number
        for column_number, raw_name in next(filter(None, rows), {}).items()
    }


def _iter_rows(workbook: zipfile.ZipFile, sheet: str) -> Iterator[dict[int, str]]:
    """Yield each row's non-empty cells, keyed by column number. Rows omitted from the file yield empty dicts."""
    sheet_part, strings_part = _locate_parts(workbook, sheet)
    shared_strings = (
        [_extract_text(item) for item in _iter_elements(workbook, strings_part, "si")]
        if strings_part
        else []
    )
    prev_row_number = 0
    for row in _iter_elements(workbook, sheet_part, "row"):
        row_number = int(row.get("r", prev_row_number + 1))
        yield from ({} for _ in range(prev_row_number + 1, row_number))
        prev_row_number = row_number
        cells, column_number = {}, 0
        for cell in row:
            address = cell.get("r")
            column_number = (
                _column_number(address.rstrip("0123456789"))
                if address
                else column_number + 1
            )
            if value := _parse_cell_value(cell, shared_strings):
                cells[column_number] = value
        yield cells


def _locate_parts(workbook: zipfile.ZipFile, sheet: str) -> tuple[str, str | None]:
    """Return the archive paths of the named sheet and the shared strings table, if present."""
    parts_by_id, strings_part = {}, None
    for relationship in _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.attrib["Id"]] = part
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            strings_part = part
    for entry in _iter_elements(workbook, "xl/workbook.xml", "sheet"):
        attributes = {_local_name(name): value for name, value in entry.items()}
        if attributes["name"] == sheet:
            return parts_by_id[attributes["id"]], strings_part
    raise LookupError(f"no sheet named {sheet}")


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield a part's elements matching ``tag`` in any namespace, clearing each after use to free memory."""
    with workbook.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == tag:
                yield element
                element.clear()


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    for child in cell:
        tag = _local_name(child.tag)
        if tag == "is":
            return _extract_text(child)
        if tag == "v" and child.text:
            return _decode_stored_value(cell.get("t", "n"), child.text, shared_strings)
    return None


def _decode_stored_value(
    cell_type: str, raw_value: str, shared_strings: list[str]
) -> str | None:
    match cell_type:
        case "s":
            return shared_strings[int(raw_value)]
        case "b":
            return str(raw_value in ("1", "true"))
        case "e":
            return None
        case "n" if not raw_value.lstrip("-").isdigit():
            return repr(float(raw_value)).removesuffix(".0")
    return raw_value


def _extract_text(item: ElementTree.Element) -> str:
    """Return a string item's text, concatenating rich text runs and skipping phonetic hints."""
    nodes = [item, *(child for child in item if _local_name(child.tag) == "r")]
    text = "".join(
        t.text or "" for node in nodes for t in node if _local_name(t.tag) == "t"
    )
    return _ESCAPED_CHARACTER.sub(lambda escape: chr(int(escape[1], 16)), text)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
