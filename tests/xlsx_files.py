"""Minimal xlsx reader and writer for tests, independent of the library's implementation."""

import io
import re
import zipfile
from datetime import date, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_EXCEL_EPOCH = date(1899, 12, 30)

# Styles 1 and 2 are date formats. Style 3 is a number format that could be mistaken for a date format.
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;per day&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


def make_workbook(
    sheets: dict[str, list[list] | str], shared_strings: str = "", settings: str = ""
) -> bytes:
    """Build an xlsx file from lists of rows or raw XML. Sheet files are numbered in reverse so readers cannot rely on order."""
    members, relationships, sheet_tags = {}, [], []
    for sheet_id, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        xml = (
            rows
            if isinstance(rows, str)
            else "".join(_row(*row) for row in enumerate(rows, start=1))
        )
        members[f"xl/worksheets/sheet{sheet_id}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{xml}</sheetData></worksheet>"
        )
        relationships.append(
            (f"s{sheet_id}", "worksheet", f"/xl/worksheets/sheet{sheet_id}.xml")
        )
        sheet_tags.append(
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="s{sheet_id}"/>'
        )
    relationships += [
        ("a", "styles", "styles.xml"),
        ("b", "sharedStrings", "strings.xml"),
    ]
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    members["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    workbook_xml = f"{settings}<sheets>{''.join(sheet_tags)}</sheets>"
    members["xl/workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{workbook_xml}</workbook>'
    )
    members["xl/styles.xml"] = _STYLES_XML
    members["xl/strings.xml"] = f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member, text in members.items():
            archive.writestr(member, text)
    return buffer.getvalue()


def read_workbook(
    content: bytes, parse_number=str
) -> dict[str, dict[int, dict[str, object]]] | None:
    """Return ``{sheet name: {row number: {column letters: value}}}``, or ``None`` if the content is not a zip file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(member: str, tag: str) -> list:
        if member not in archive.namelist():
            return []
        return minidom.parseString(archive.read(member)).getElementsByTagName(tag)

    shared_strings = [
        _text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(
            "xl/" + relationships[sheet.getAttribute("r:id")].getAttribute("Target"),
            "c",
        ):
            column, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            assert cell.parentNode.getAttribute("r") == row_no
            if (value := _parse_cell_value(cell, shared_strings, parse_number)) != "":
                rows.setdefault(int(row_no), {})[column] = value
    return sheets


def sheet_to_records(
    sheet: dict[int, dict[str, object]],
) -> dict[int, dict[str, object]]:
    """Return the data rows by row number, with each row's values keyed by column header."""
    header = sheet.get(1, {})
    return {
        row_no: {
            header[column]: value for column, value in cells.items() if column in header
        }
        for row_no, cells in sheet.items()
        if row_no > 1
    }


def _row(row_no: int, values: list) -> str:
    cells = []
    for index, value in enumerate(values):
        address = f'r="{chr(ord("A") + index)}{row_no}"'
        if isinstance(value, str):
            cells.append(
                f'<c {address} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        elif isinstance(value, date):
            cells.append(f'<c {address} s="1"><v>{(value - _EXCEL_EPOCH).days}</v></c>')
        elif value is not None:
            cells.append(f"<c {address}><v>{value}</v></c>")
    return f'<row r="{row_no}">{"".join(cells)}</row>'


def _text(element, tag: str) -> str:
    return "".join(
        node.data
        for descendant in element.getElementsByTagName(tag)
        for node in descendant.childNodes
    )


def _parse_cell_value(cell, shared_strings: list[str], parse_number):
    cell_type = cell.getAttribute("t")
    raw_value = _text(cell, "v")
    if cell_type == "inlineStr":
        return re.sub(
            r"_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), _text(cell, "t")
        )
    if cell_type == "e" or not raw_value:
        return ""
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    return (
        str(_EXCEL_EPOCH + timedelta(int(raw_value)))
        if cell.getAttribute("s") in ("1", "2")
        else parse_number(raw_value)
    )
