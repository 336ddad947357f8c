"""Read ``.xlsx`` workbooks, treating each as a directory with one CSV file per sheet.

A workbook is a non-splittable ZIP archive, but the format limits each sheet to about a million rows.
One task streams out the raw cell values; Spark then handles string conversion and column mapping.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from string import ascii_uppercase
from urllib.parse import quote
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit, substring_index, transform
from pyspark.sql.types import ArrayType

from tradeloom.execution import materialize, register_module_by_value
from tradeloom.functions.names import is_lock_file, is_workbook, with_extension
from tradeloom.functions.spreadsheet import cell_text
from tradeloom.operators.joins import anti_join
from tradeloom.sources.headers import HeaderKeywords, map_cells_by_header
from tradeloom.sources.payloads import decode_payloads
from tradeloom.sources.schemas import LONG, build_schema
from tradeloom.sources.text_files import log_skipped_files

register_module_by_value(__name__)

# XLSX cell types and the IDs of the built-in date and time number formats.
_CELL_KINDS = {
    "s": "text",
    "str": "text",
    "inlineStr": "text",
    "n": "number",
    "d": "iso_time",
    "b": "boolean",
}
_DATE_FORMAT_IDS = {
    str(format_id)
    for format_id in (*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59))
}
_ESCAPED_CHARACTER = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")

_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ROW_SCHEMA = build_schema(
    "sheet_no",
    "sheet_file",
    "place",
    "cells",
    "error",
    sheet_no=LONG,
    place=LONG,
    cells=ArrayType(build_schema("kind", "value")),
)


def read_sheets_by_header(
    workbooks_df: DataFrame,
    columns: Sequence[str],
    header_keywords: HeaderKeywords | None = None,
    all_sheets: bool = True,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Read data rows from all sheets, or each workbook's first sheet, with the same schema as CSV records.

    ``file_path`` is ``a.xlsx/<sheet>.csv``, or ``a.csv`` when only the first sheet is read. Blank rows
    are ignored, so the header is the first non-empty row. A workbook with any corruption is logged
    and skipped entirely.
    """
    rows_df = materialize(read_workbook_rows(workbooks_df), "workbook-rows")
    corrupt_files_df = rows_df.filter("error IS NOT NULL").selectExpr(
        "file_path", "error AS reason"
    )
    log_skipped_files(corrupt_files_df)
    sheet_path = (
        concat_ws("/", "file_path", "sheet_file")
        if all_sheets
        else with_extension("file_path", ".csv")
    )
    sheet_rows_df = anti_join(
        rows_df if all_sheets else rows_df.filter("sheet_no = 0"),
        corrupt_files_df,
        ["file_path"],
    ).select(
        transform("cells", lambda cell: cell_text(cell["kind"], cell["value"])).alias(
            "cells"
        ),
        sheet_path.alias("file_path"),
        "file_time",
        lit(0).cast("bigint").alias("split_start"),
        "place",
    )
    headers_df = sheet_rows_df.filter("place = 0").selectExpr(
        "file_path", "cells AS header"
    )
    return map_cells_by_header(
        sheet_rows_df.filter("place > 0"),
        headers_df,
        columns,
        header_keywords,
        required_columns,
    )


def find_unconverted_workbooks(files_df: DataFrame) -> DataFrame:
    """Return workbooks that have no sibling CSV file with the same base name, excluding lock files."""
    workbooks_df = files_df.filter(
        is_workbook("file_path") & ~is_lock_file(substring_index("file_path", "/", -1))
    )
    return anti_join(
        workbooks_df, files_df, {"file_path": with_extension("file_path", ".csv")}
    )


def read_workbook_rows(workbooks_df: DataFrame) -> DataFrame:
    """Parse rows into ``cells`` with a ``kind`` and ``value``. A corrupt workbook ends with an ``error`` row."""
    return decode_payloads(workbooks_df, _iter_workbook_rows, _ROW_SCHEMA)


def _iter_workbook_rows(payload: bytes) -> Iterator[dict]:
    try:
        workbook = zipfile.ZipFile(io.BytesIO(payload))
        has_shared_strings = "xl/sharedStrings.xml" in workbook.namelist()
        shared_strings = (
            [
                _parse_rich_text(element)
                for element in _iter_elements(workbook, "xl/sharedStrings.xml", "si")
            ]
            if has_shared_strings
            else []
        )
        date_styles = _find_date_styles(workbook)
        for sheet_index, (sheet_name, part_path) in enumerate(
            _iter_sheet_parts(workbook)
        ):
            sheet_metadata = {
                "sheet_no": sheet_index,
                "sheet_file": f"{quote(sheet_name, safe='')}.csv",
            }
            rows = (
                _parse_row_cells(row, shared_strings, date_styles)
                for row in _iter_elements(workbook, part_path, "row")
            )
            for row_index, cells in enumerate(filter(None, rows)):
                yield {**sheet_metadata, "place": row_index, "cells": cells}
    except _CORRUPT_WORKBOOK_ERRORS as error:
        yield {"error": f"{type(error).__name__}: {error}"}


def _iter_sheet_parts(workbook: zipfile.ZipFile) -> Iterator[tuple[str, str]]:
    relationships = _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    part_paths = {
        rel.get("Id"): posixpath.join("xl", rel.attrib["Target"]).lstrip("/")
        for rel in relationships
    }
    for sheet in _iter_elements(workbook, "xl/workbook.xml", "sheet"):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        yield attributes["name"], part_paths[attributes["id"]]


def _find_date_styles(workbook: zipfile.ZipFile) -> set[str]:
    """Return the indices of cell styles that use a date or time format.

    Dates are stored as serial numbers, so only the style's number format identifies them.
    """
    if any(
        properties.get("date1904") in ("1", "true")
        for properties in _iter_elements(workbook, "xl/workbook.xml", "workbookPr")
    ):
        raise ValueError(
            "its days are counted from 1904; save it with the 1900 date system"
        )
    if "xl/styles.xml" not in workbook.namelist():
        return set()
    styles = ElementTree.fromstring(workbook.read("xl/styles.xml"))
    date_format_ids = _DATE_FORMAT_IDS | {
        custom_format.get("numFmtId")
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "(?i)[dmyh]",
            re.sub(
                r'"[^"]*"|\[[^]]*]|[\\_*].', "", custom_format.get("formatCode", "")
            ),
        )
    }
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(style_index)
        for style_index, format_id in enumerate(format_ids)
        if format_id in date_format_ids
    }


def _parse_row_cells(
    row: Element, shared_strings: list[str], date_styles: set[str]
) -> list[dict | None]:
    """Return a row's cells up to the last non-empty one, filling gaps with ``None``.

    XLSX rows are sparse: empty cells are omitted and the rest carry a column reference.
    """
    cells = {}
    column_number = 0
    namespace = row.tag.removesuffix("row")
    for cell in row.findall(f"{namespace}c"):
        column_number = (
            _column_letters_to_number(cell.get("r", "").rstrip("0123456789"))
            or column_number + 1
        )
        cell_type = cell.get("t", "n")
        inline_string = cell.find(f"{namespace}is")
        value = (
            cell.findtext(f"{namespace}v")
            if inline_string is None
            else _parse_rich_text(inline_string)
        )
        if value:
            kind = (
                "day_number"
                if cell_type == "n" and cell.get("s") in date_styles
                else _CELL_KINDS.get(cell_type)
            )
            cells[column_number] = {
                "kind": kind,
                "value": shared_strings[int(value)] if cell_type == "s" else value,
            }
    return [cells.get(number) for number in range(1, max(cells, default=0) + 1)]


def _column_letters_to_number(letters: str) -> int:
    """Convert column letters to a number (``A`` is 1, ``AA`` is 27). XLSX columns have at most three letters."""
    number = 0
    for letter in letters[:3]:
        number = 26 * number + ascii_uppercase.index(letter) + 1
    return number


def _parse_rich_text(element: Element) -> str:
    """Concatenate an element's text runs and decode escaped control characters such as ``_x000D_``."""
    namespace = element.tag[: element.tag.find("}") + 1]
    text = "".join(
        [
            run.findtext(f"{namespace}t", "")
            for run in (element, *element.findall(f"{namespace}r"))
        ]
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _iter_elements(
    workbook: zipfile.ZipFile, part_path: str, tag_name: str
) -> Iterator[Element]:
    """Yield the ``tag_name`` elements of an XML part. Each is cleared when the iterator advances."""
    for _, element in ElementTree.iterparse(workbook.open(part_path)):
        if element.tag.rpartition("}")[2] == tag_name:
            yield element
            element.clear()
