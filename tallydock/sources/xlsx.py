"""Streaming parser that reads the cells of one ``.xlsx`` worksheet as text."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from xml.etree import ElementTree

# Each workbook's output ends with a status row whose ``line_no`` is null. Its ``problem`` is null on success.
# ``date_cells`` lists the positions of the date cells, whose values are formatted as yyyy-MM-dd.
ROW_SCHEMA = (
    "line_no bigint, cells array<string>, date_cells array<int>, problem string"
)

# Built-in number format IDs for dates and times (ECMA-376, part 1, 18.8.30).
DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    RuntimeError,
)
_INVALID_CONTENT_ERRORS = (LookupError, ValueError, ArithmeticError)


def sheet_rows(content: bytes | None, sheet_name: str | None) -> Iterator[tuple]:
    """Yield the rows of the named sheet (default: the first). Formulas use cached values; error cells are empty."""
    try:
        workbook = _Workbook(content)
        sheet_path = (
            workbook.sheets.get(sheet_name)
            if sheet_name
            else next(iter(workbook.sheets.values()), None)
        )
        if sheet_path:
            yield from workbook.rows(sheet_path)
        yield None, None, None, None if sheet_path else "no_sheet"
    except _CORRUPT_FILE_ERRORS + _INVALID_CONTENT_ERRORS:
        yield None, None, None, "unreadable"


class _Workbook:
    def __init__(self, content: bytes | None):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        workbook_xml = self._parse("xl/workbook.xml")
        targets = {
            rel.get("Id"): rel.attrib["Target"]
            for rel in self._parse("xl/_rels/workbook.xml.rels")
        }
        self.sheets = {
            sheet.get("name"): posixpath.normpath(
                posixpath.join("/xl", targets[rel_id])
            )[1:]
            for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook_xml.iterfind("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)
        parts = set(self._zip.namelist())
        shared_strings = (
            self._stream("xl/sharedStrings.xml", "si")
            if "xl/sharedStrings.xml" in parts
            else ()
        )
        self._strings = [_extract_rich_text(item) for item in shared_strings]
        self._date_styles = (
            _date_styles(self._parse("xl/styles.xml"))
            if "xl/styles.xml" in parts
            else set()
        )

    def rows(self, sheet_path: str) -> Iterator[tuple]:
        row_no = 0
        for row in self._stream(sheet_path, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells, date_cells = [], []
            for cell in row.iterfind("{*}c"):
                cells += [""] * (
                    _parse_column_number(cell.get("r", "")) - 1 - len(cells)
                )
                cell_type = cell.get("t", "n")
                value = cell.findtext("{*}v")
                if value and (
                    cell_type == "d"
                    or cell_type == "n"
                    and cell.get("s") in self._date_styles
                ):
                    date_cells.append(len(cells))
                    cells.append(
                        value[:10] if cell_type == "d" else self._day(float(value))
                    )
                else:
                    cells.append(self._text(cell, cell_type, value))
            yield row_no, cells, date_cells, None

    def _text(
        self, cell: ElementTree.Element, cell_type: str, value: str | None
    ) -> str:
        if cell_type == "inlineStr":
            return "".join(map(_extract_rich_text, cell.iterfind("{*}is")))
        if not value or cell_type == "e":
            return ""
        if cell_type == "n":
            digits = format(Decimal(value), "f")
            return digits.rstrip("0").removesuffix(".") if "." in digits else digits
        if cell_type == "b":
            return "true" if value == "1" else "false"
        return self._strings[int(value)] if cell_type == "s" else value

    def _day(self, serial: float) -> str:
        is_in_range = 0 <= serial <= (date.max - self._day_zero).days
        return (
            (self._day_zero + timedelta(days=int(serial))).isoformat()
            if is_in_range
            else ""
        )

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._zip.read(part))

    def _stream(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        with self._zip.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.rpartition("}")[2] == tag:
                    yield element
                    element.clear()


def _extract_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of the cell styles that format numbers as dates."""
    date_format_ids = set(DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        if re.search(
            "[dmyhs]",
            re.sub(
                r'"[^"]*"|\[[^]]*]|[\\_*].', "", custom_format.get("formatCode", "")
            ),
            re.IGNORECASE,
        ):
            date_format_ids.add(int(custom_format.attrib["numFmtId"]))
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _parse_column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference, e.g. 1 for ``A7`` and 27 for ``AA7``."""
    column_number = 0
    for letter in re.match("[A-Z]{0,3}", cell_ref)[0]:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number
