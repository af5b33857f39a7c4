"""Just enough of the XLSX format to stream one sheet's cells in or out, inside a task."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from io import TextIOWrapper
from typing import IO
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

MAX_SHEET_ROWS = 1_048_576
# Spreadsheets hold numbers as doubles, so longer numbers are written as text to stay exact.
MAX_NUMBER_DIGITS = 15

_SHEET_NAME_PATTERN = re.compile(r"[^\[\]:*?/\\]{1,31}")
# Characters that XML can't carry are spelled _xHHHH_, and so is an underscore that looks like it.
_ESCAPE_PATTERN = re.compile("_(?=x[0-9A-Fa-f]{4})|[\x00-\x08\x0b-\x1f\ufffe\uffff]")
_UNESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Override PartName="/xl/workbook.xml"'
        f' ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml"'
        f' ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships"><Relationship Id="rId1"'
        f' Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships"><Relationship Id="rId1"'
        f' Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    ),
}


def validate_sheet_name(name: str) -> None:
    """Raise ``ValueError`` unless spreadsheet programs accept ``name`` for a sheet."""
    if not _SHEET_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a valid sheet name")


def write_sheet(
    target: IO[bytes], sheet_name: str, rows: Iterable[Sequence[object]]
) -> int:
    """Write a workbook with one sheet, and return its number of rows. Text is never a formula."""
    number = 0
    with ZipFile(target, "w", ZIP_DEFLATED, compresslevel=1) as workbook:
        for name, content in _STATIC_PARTS.items():
            workbook.writestr(name, content)
        workbook.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            f'<sheet name={quoteattr(sheet_name)} sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        part = workbook.open("xl/worksheets/sheet1.xml", "w")
        with TextIOWrapper(part, encoding="utf-8", newline="") as sheet:
            sheet.write(f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>')
            for number, row in enumerate(rows, 1):
                cells = (
                    _build_cell_xml(f"{_index_to_column_letters(i)}{number}", v)
                    for i, v in enumerate(row)
                )
                sheet.write(f'<row r="{number}">{"".join(cells)}</row>')
            sheet.write("</sheetData></worksheet>")
    return number


def read_first_sheet(source: IO[bytes]) -> Iterator[list[str | None]]:
    """Yield the first sheet's rows as cell text. Skipped cells are None, and skipped rows empty."""
    with ZipFile(source) as workbook:
        sheet_part, strings_part = _locate_parts(workbook)
        shared = []
        if strings_part:
            shared = [
                _read_string_item(item)
                for item in _iter_elements(workbook.open(strings_part), "si")
            ]
        previous = None
        for row in _iter_elements(workbook.open(sheet_part), "row"):
            number = int(row.get("r") or (previous or 0) + 1)
            if previous is not None:
                yield from (
                    [] for _ in range(previous + 1, min(number, MAX_SHEET_ROWS))
                )
            previous = number
            cells: list[str | None] = []
            for cell in row:
                if reference := cell.get("r"):
                    cells += [None] * (
                        _column_letters_to_index(reference.rstrip("0123456789"))
                        - len(cells)
                    )
                cells.append(_read_cell_text(cell, shared))
            yield cells


def _build_cell_xml(reference: str, value: object) -> str:
    if value is None:
        return ""
    if type(value) in (int, float, Decimal):
        number = Decimal(str(value))
        if number.is_finite() and len(number.as_tuple().digits) <= MAX_NUMBER_DIGITS:
            return f'<c r="{reference}"><v>{value}</v></c>'
    text = escape(
        _ESCAPE_PATTERN.sub(lambda found: f"_x{ord(found[0]):04X}_", str(value))
    )
    return f'<c r="{reference}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _read_cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    namespace = cell.tag[:-1]
    if kind == "inlineStr":
        return "".join(
            _read_string_item(item) for item in cell.findall(f"{namespace}is")
        )
    value = cell.findtext(f"{namespace}v")
    if not value:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    if kind == "d":
        return re.sub(r"T00:00:00(\.0+)?Z?$", "", value)
    if kind == "n" and not value.lstrip("-").isdigit():
        # The shortest plain digits for this double: 1.0049999999999999 was typed as 1.005.
        return f"{Decimal(repr(float(value))).normalize():f}"
    return value


def _read_string_item(item: ElementTree.Element) -> str:
    """A string item's text: its own, or that of its formatted runs, without phonetic hints."""
    parts = [
        part
        for child in item
        for part in (child if child.tag.endswith("}r") else [child])
    ]
    text = "".join(part.text or "" for part in parts if part.tag.endswith("}t"))
    return _UNESCAPE_PATTERN.sub(_unescape, text)


def _unescape(found: re.Match[str]) -> str:
    code = int(found[1], 16)
    return found[0] if 0xD800 <= code <= 0xDFFF else chr(code)


def _locate_parts(workbook: ZipFile) -> tuple[str, str | None]:
    """The archive names of the first sheet and of the shared strings."""
    book = ElementTree.fromstring(workbook.read("xl/workbook.xml"))
    if any(
        each.get("date1904") in ("1", "true") for each in book.findall("{*}workbookPr")
    ):
        raise ValueError("the workbook counts dates from 1904")
    first = book.findall("{*}sheets/{*}sheet")[0]
    link_id = {name.rpartition("}")[2]: value for name, value in first.items()}["id"]
    parts = {}
    for link in ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels")):
        name = posixpath.normpath(posixpath.join("/xl", link.attrib["Target"]))[1:]
        parts[link.attrib["Id"]] = parts[link.attrib["Type"].rpartition("/")[2]] = name
    return parts[link_id], parts.get("sharedStrings")


def _iter_elements(part: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    suffix = "}" + tag
    for _, element in ElementTree.iterparse(part):
        if element.tag.endswith(suffix):
            yield element
            element.clear()


def _index_to_column_letters(index: int) -> str:
    return (_index_to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _column_letters_to_index(letters: str) -> int:
    if not 1 <= len(letters) <= 3:
        raise ValueError(f"{letters!r} is not a column")
    last = ord(letters[-1]) - ord("A")
    return (
        last
        if len(letters) == 1
        else 26 * (_column_letters_to_index(letters[:-1]) + 1) + last
    )
