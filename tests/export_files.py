"""Write test tables in the source export formats: XLSX workbooks and CSV files."""

import csv
from collections.abc import Iterable, Sequence
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

from coursemill.sources import exports

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def cell_xml(address: str, value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{address}"><v>{value}</v></c>'
    text = escape(str(value)).replace("_x", "_x005F_x").replace("\r", "_x000D_")
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def rows_xml(rows: Iterable[Sequence]) -> str:
    lines = []
    for row_number, row in enumerate(rows, 1):
        cells = [
            cell_xml(f"{chr(ord('A') + col_index)}{row_number}", value)
            for col_index, value in enumerate(row)
        ]
        lines.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return "".join(lines)


def write_workbook(
    path: Path, sheet_data: str, shared_strings: str = "", properties: str = ""
) -> str:
    """Write a workbook with `sheet_data` in its first sheet, which is deliberately stored as `sheet2.xml`."""
    parts = {
        "workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr {properties}/><sheets>'
            '<sheet name="export" sheetId="2" r:id="b"/><sheet name="notes" sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml([["-"]])}</sheetData></worksheet>',
        "worksheets/sheet2.xml": (
            f'<?xml version="1.0" encoding="UTF-8"?>\n<worksheet xmlns="{_SPREADSHEET_NS}" xmlns:x="{_SPREADSHEET_NS}">'
            f'<cols><col min="1" max="9"/></cols><sheetData>{sheet_data}</sheetData><rowBreaks/></worksheet>'
        ),
        "sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    with ZipFile(path, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return str(path)


def _rows_with_header(table: str, records: Iterable[dict]) -> list[list]:
    headers = exports.get_headers(table)
    return [
        list(headers.values()),
        *[[record.get(name) for name in headers] for record in records],
    ]


def write_table_workbook(path: Path, table: str, records: Iterable[dict]) -> str:
    return write_workbook(path, rows_xml(_rows_with_header(table, records)))


def write_table_csv(
    path: Path, table: str, records: Iterable[dict], encoding: str
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows(_rows_with_header(table, records))
    return str(path)
