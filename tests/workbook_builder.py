"""Build minimal ``.xlsx`` files with the Office Open XML layout that spreadsheet applications use."""

import io
import zipfile
from datetime import datetime, timedelta
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
_COLUMNS = [*ascii_uppercase, *(f"A{letter}" for letter in ascii_uppercase)]
# Style 1 is a built-in date format, 2 a custom date format, and 3 a number format whose text contains date letters.
_STYLES = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; dozen&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


class RawCell(str):
    """Raw cell XML, written verbatim after the cell reference in the ``<c>`` element."""


def build_workbook(sheets: dict[str, list[list]]) -> bytes:
    shared_strings: dict[str, int] = {}
    parts = {
        f"xl/worksheets/s{i}.xml": _sheet_xml(rows, shared_strings)
        for i, rows in enumerate(sheets.values())
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>'
        for i in range(len(sheets))
    )
    strings_xml = "".join(
        f"<si><t>{escape(text)}</t></si>" for text in shared_strings
    ).replace("\r", "_x000D_")
    parts["xl/workbook.xml"] = (
        f"<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}><sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["xl/sharedStrings.xml"] = f"<sst {_MAIN_XMLNS}>{strings_xml}</sst>"
    parts["xl/styles.xml"] = _STYLES
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _sheet_xml(rows: list[list], shared_strings: dict[str, int]) -> str:
    elements = []
    for row_num, row in enumerate(rows, 1):
        cells = (
            (column, value) for column, value in zip(_COLUMNS, row) if value is not None
        )
        elements += [
            "<row>",
            *(
                f'<c r="{column}{row_num}" {_cell_xml(value, shared_strings)}</c>'
                for column, value in cells
            ),
            "</row>",
        ]
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{''.join(elements)}</sheetData></worksheet>"


def _cell_xml(value, shared_strings: dict[str, int]) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, str):
        return f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
    if isinstance(value, bool):
        return f't="b"><v>{value:d}</v>'
    if isinstance(value, datetime):
        return f's="{2 if value.hour else 1}"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v>'
    return f's="3"><v>{value!r}</v>'
