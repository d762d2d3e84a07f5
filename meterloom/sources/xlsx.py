"""Extract cell text from a single xlsx file. Runs inside Spark tasks; see ``sources.workbooks``."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import date
from functools import cached_property
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

# Built-in number formats that display a date (ECMA-376, part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {
    *range(14, 18),
    22,
    *range(27, 32),
    *range(34, 37),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

_EPOCH_1900 = date(1899, 12, 30).toordinal()
_EPOCH_1904 = date(1904, 1, 1).toordinal()

# Start with a small chunk to keep header-only reads cheap.
_FIRST_CHUNK_BYTES = 1 << 11
_MAX_CHUNK_BYTES = 1 << 16


class DateText(str):
    """Marker type for the text of a date-formatted numeric cell."""


class Workbook:
    """Reader for an xlsx workbook. Corrupt content raises an error, either on open or when a sheet is read."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._parts: dict[str, str] = {}
        for rel in self._parse("xl/_rels/workbook.xml.rels"):
            member = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            self._parts[rel.attrib["Id"]] = self._parts[
                posixpath.basename(rel.attrib["Type"])
            ] = member
        workbook_xml = self._parse("xl/workbook.xml")
        self.sheets = {
            sheet.attrib["name"]: self._parts[rel_id]
            for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in workbook_xml.iterfind("{*}workbookPr")
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield ``(row number, {column number: text})`` for each row with at least one non-empty, non-error cell."""
        row_no, column_cache = 0, {}
        for row in self._row_elements(self.sheets[sheet]):
            row_no = int(row.get("r", row_no + 1))
            value_tag = row.tag.removesuffix("row") + "v"
            cells, column = {}, 0
            for cell in row:
                if letters := cell.get("r", "").rstrip("0123456789"):
                    column = column_cache.get(letters) or column_cache.setdefault(
                        letters, _column_number(letters)
                    )
                else:
                    column += 1
                if text := self._text(cell, cell.findtext(value_tag)):
                    cells[column] = text
            if cells:
                yield row_no, cells

    def check(self, sheet: str) -> None:
        """Raise an error if the sheet is corrupt. This is much faster than decoding it."""
        with self._archive.open(self.sheets[sheet]) as stream:
            expat.ParserCreate().ParseFile(stream)

    def count_rows(self, sheet: str) -> int:
        """Count the rows in a sheet written by this library, without decoding their cells."""
        end_tag, count, tail = b"</row>", 0, b""
        with self._archive.open(self.sheets[sheet]) as stream:
            while chunk := stream.read(_MAX_CHUNK_BYTES):
                buffer = tail + chunk
                count, tail = count + buffer.count(end_tag), buffer[1 - len(end_tag) :]
        return count

    def _text(self, cell: Element, value: str | None) -> str | None:
        cell_type = cell.get("t", "n")
        if not value:
            is_inline = cell_type == "inlineStr"
            return (
                "".join(
                    [
                        _extract_text(child)
                        for child in cell
                        if child.tag.endswith("}is")
                    ]
                )
                if is_inline
                else None
            )
        if cell_type == "s":
            return self._shared_strings[int(value)]
        if cell_type == "n":
            return (
                self._day(value) if cell.get("s", "0") in self._date_styles else value
            )
        if cell_type == "e":
            return None
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        return value.partition("T")[0] if cell_type == "d" else value

    def _day(self, serial: str) -> str:
        try:
            days = int(float(serial))
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            epoch = _EPOCH_1904 if self._from_1904 else _EPOCH_1900 + (days < 60)
            return DateText(date.fromordinal(epoch + days))
        except (OverflowError, ValueError):
            return serial

    @cached_property
    def _shared_strings(self) -> list[str]:
        string_table = self._parse(
            self._parts.get("sharedStrings", "xl/sharedStrings.xml")
        )
        return [_extract_text(item) for item in string_table]

    @cached_property
    def _date_styles(self) -> set[str]:
        if "styles" not in self._parts:
            return set()
        styles = self._parse(self._parts["styles"])
        is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            format_code = _FORMAT_LITERALS.sub(
                "", custom_format.attrib["formatCode"]
            ).lower()
            is_date_format[int(custom_format.attrib["numFmtId"])] = any(
                token in format_code for token in ("y", "d", "mmm")
            )
        format_ids = [
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        ]
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _row_elements(self, member: str) -> Iterator[Element]:
        """Parse incrementally in growing chunks, removing completed rows from the tree to limit memory use."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        chunk_size = _FIRST_CHUNK_BYTES
        with self._archive.open(member) as stream:
            while chunk := stream.read(chunk_size):
                parser.feed(chunk)
                chunk_size = min(16 * chunk_size, _MAX_CHUNK_BYTES)
                if (rows := document.find("*/{*}sheetData")) is not None:
                    yield from rows[:-1]
                    del rows[:-1]
        parser.close()
        yield from document.iterfind("*/{*}sheetData/*")

    def _parse(self, member: str) -> Element:
        return ElementTree.fromstring(self._archive.read(member))


def _extract_text(element: Element) -> str:
    """Return the text of a plain or rich text element, excluding phonetic hints."""
    if len(element) == 1 and element[0].tag.endswith("}t"):
        text = element[0].text or ""
    else:
        text = "".join(
            node.text or ""
            for node in (*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t"))
        )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
