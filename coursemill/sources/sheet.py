"""Parse the first sheet of an XLSX workbook into cells.

This module is pickled by value and runs inside Spark tasks, so it must not import from the rest of the package.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from zipfile import ZipFile

# Text (str), a number's raw digits (bytes, so that 64-bit IDs stay exact), or a formula error (ValueError).
Cell = str | bytes | ValueError
# A cell's raw column letters, type and value. Any of them may be empty.
_RawCell = tuple[bytes, bytes, bytes]

_BLOCK_BYTES = 1 << 18
# Matches the markup that spreadsheet applications write for nearly every cell.
_PLAIN_CELL = re.compile(
    rb'<c r="([A-Z]+)\d+"(?: s="\d+")?(?: t="(\w+)")?>'
    rb'<(?:v|is><t|is><t xml:space="preserve")>([^<&\r]*)</(?:v|t></is)></c>'
)
# Characters that are invalid in XML are escaped as _xHHHH_.
_ESCAPE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _extract_rich_text(element: ElementTree.Element) -> str:
    return "".join(
        run.text or ""
        for run in [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
    )


def _parse_raw_cell(cell: ElementTree.Element) -> _RawCell:
    inline_string = cell.find("{*}is")
    value = (
        cell.findtext("{*}v", "")
        if inline_string is None
        else _extract_rich_text(inline_string)
    )
    return (
        cell.get("r", "").rstrip("0123456789").encode(),
        cell.get("t", "").encode(),
        value.encode(),
    )


def _parse_rows(
    parser: ElementTree.XMLPullParser, xml: bytes
) -> Iterator[list[_RawCell]]:
    """Feed `xml` to the parser and yield each completed row."""
    parser.feed(xml)
    parser.flush()
    for _, element in parser.read_events():
        if element.tag.endswith("}row"):
            yield [_parse_raw_cell(cell) for cell in element]
            element.clear()


class _ColumnIndexMap(dict):
    """Maps A to 0, B to 1, AA to 26 and so on."""

    def __missing__(self, letters: bytes) -> int:
        prefix_value = self[letters[:-1]] + 1 if len(letters) > 1 else 0
        self[letters] = 26 * prefix_value + letters[-1] - ord("A")
        return self[letters]


class FirstSheet:
    """Reader for the first sheet listed in a workbook, regardless of its part name."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        workbook = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))

        properties = workbook.find("{*}workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

        first_sheet = workbook.find("{*}sheets/{*}sheet")
        relationship_id = next(
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        self._shared_strings = []
        for relationship in ElementTree.fromstring(
            self._archive.read("xl/_rels/workbook.xml.rels")
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", relationship.get("Target"))
            ).lstrip("/")
            if relationship.get("Id") == relationship_id:
                self._sheet_part = part
            elif relationship.get("Type").endswith("/sharedStrings"):
                self._shared_strings = list(self._strings(part))

    def rows(self) -> Iterator[dict[int, Cell]]:
        """Yield each row as a dict of cells keyed by column index, skipping empty cells and rows."""
        column_indexes = _ColumnIndexMap()
        for raw_cells in self._raw_rows():
            cells, column = {}, -1
            for letters, cell_type, value in raw_cells:
                column = column_indexes[letters] if letters else column + 1
                if value and cell_type and cell_type != b"n":
                    value = (
                        self._shared_strings[int(value)]
                        if cell_type == b"s"
                        else _unescape(value.decode())
                    )
                if value:
                    cells[column] = (
                        ValueError(f"a cell holds the error {value}")
                        if cell_type == b"e"
                        else value
                    )
            if cells:
                yield cells

    def time_text(self, cell: Cell | None) -> str | None:
        """Convert an Excel serial date to a timestamp string, rounded to the second. Text is returned unchanged."""
        if isinstance(cell, bytes):
            return str(self._day_zero + timedelta(seconds=round(float(cell) * 86_400)))
        return cell

    def _strings(self, part: str) -> Iterator[str]:
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith("}si"):
                    yield _unescape(_extract_rich_text(element))
                    element.clear()

    def _raw_rows(self) -> Iterator[list[_RawCell]]:
        """Parse complete rows of plain cells by regex (several times faster), falling back to the XML parser."""
        parser = ElementTree.XMLPullParser()
        seen_comment_or_cdata = False
        with self._archive.open(self._sheet_part) as stream:
            while block := stream.read(_BLOCK_BYTES):
                seen_comment_or_cdata |= b"<!" in block
                *chunks, remainder = block.split(b"</row>")
                for chunk in chunks:
                    cells = _PLAIN_CELL.findall(chunk)
                    if (
                        chunk.startswith(b"<row ")
                        and len(cells) == chunk.count(b"c>")
                        and not seen_comment_or_cdata
                    ):
                        yield cells
                    else:
                        yield from _parse_rows(parser, chunk + b"</row>")
                yield from _parse_rows(parser, remainder)
        parser.close()
