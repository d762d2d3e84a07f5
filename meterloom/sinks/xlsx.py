"""Serialize rows of cells to an xlsx file. Runs inside Spark tasks; see ``sinks.workbooks``."""

import io
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterable
from itertools import chain
from xml.sax.saxutils import quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

# Namespaces and content types defined by ECMA-376.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_SPREADSHEET_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml"
)
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# Minimal valid stylesheet, plus a date format at style index 1.
_STYLES_XML = (
    f'<styleSheet xmlns="{_MAIN_NS}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
    '<fonts><font/></fonts><fills><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills><borders><border/></borders>'
    '<cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs>'
    "</styleSheet>"
)

# Escaped as _xHHHH_: characters that XML forbids or normalizes, and literal text resembling such an escape.
_ILLEGAL_XML_CHARS = "[\x00-\x08\x0b-\x1f\U0000fffe\U0000ffff]"
_NEEDS_ESCAPE_PATTERN = re.compile(_ILLEGAL_XML_CHARS + "|_(?=x[0-9a-fA-F]{4})")

# Sheets that reach this size may exceed 4 GB, so they use ZIP64 headers. Smaller ones don't, as old readers reject ZIP64.
_ZIP64_THRESHOLD_BYTES = 128 << 20


def render_rows(
    cells: pa.ListArray,
    row_numbers: np.ndarray,
    number_masks: np.ndarray,
    date_masks: np.ndarray,
) -> pa.StringArray:
    """Render each array of cell text as a ``<row>`` element, omitting null cells.

    ``number_masks`` holds one bitmask per row: bit i marks cell i as numeric, and the sign bit covers cell 63
    onward. ``date_masks`` uses the same layout to mark the numeric cells that are formatted as dates.
    """
    offsets = cells.offsets.to_numpy() - cells.offsets[0].as_py()
    row_idx = np.repeat(np.arange(len(cells)), np.diff(offsets))
    col_idx = np.arange(len(row_idx)) - offsets[row_idx]
    is_number, is_date = (
        (masks[row_idx] >> np.minimum(col_idx, 63)) & 1
        for masks in (number_masks, date_masks)
    )
    row_labels = pa.array(row_numbers).cast(pa.string())
    column_labels = pa.array(
        [_column_letters(index) for index in range(col_idx.max() + 1)]
    )
    cell_xml = pc.binary_join_element_wise(
        '<c r="',
        column_labels.take(col_idx),
        row_labels.take(row_idx),
        pa.array(['" t="inlineStr"><is><t>', '"><v>', '" s="1"><v>']).take(
            is_number + is_date
        ),
        _escape(cells.flatten()),
        pa.array(["</t></is></c>", "</v></c>"]).take(is_number),
        "",
    )
    row_contents = pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), cell_xml.fill_null("")), ""
    )
    return pc.binary_join_element_wise(
        '<row r="', row_labels, '">', row_contents, "</row>", ""
    )


def pack_workbook(
    sheets: Iterable[tuple[str, Iterable[pa.StringArray]]], has_dates: bool = False
) -> bytes:
    """Build an xlsx file from (sheet name, rendered row batches) pairs. Only date cells need the styles part."""
    buffer, sheet_names = io.BytesIO(), []
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, batches in sheets:
            sheet_names.append(name)
            chunks = (
                pc.binary_join(pa.ListArray.from_arrays([0, len(batch)], batch), "")[
                    0
                ].as_buffer()
                for batch in batches
            )
            head = bytearray(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}" xml:space="preserve"><sheetData>'.encode()
            )
            while len(head) < _ZIP64_THRESHOLD_BYTES and (chunk := next(chunks, None)):
                head += chunk
            member = f"xl/worksheets/sheet{len(sheet_names)}.xml"
            with archive.open(
                member, "w", force_zip64=len(head) >= _ZIP64_THRESHOLD_BYTES
            ) as sheet:
                sheet.writelines(chain([head], chunks, [b"</sheetData></worksheet>"]))
        for member, text in _build_package_parts(sheet_names, has_dates).items():
            archive.writestr(member, _XML_DECLARATION + text)
    return buffer.getvalue()


def file_exists(filesystem: fs.FileSystem, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def write_file_atomically(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    """Write to a hidden temp file and rename it, so a failed task never leaves a partial file at ``path``."""
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def _escape(texts: pa.StringArray) -> pa.StringArray:
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        texts = pc.replace_substring(texts, character, entity)
    mask = pc.match_substring_regex(texts, _ILLEGAL_XML_CHARS + "|_x").fill_null(False)
    escaped = [
        _NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
        for text in texts.filter(mask).tolist()
    ]
    return (
        pc.replace_with_mask(texts, mask, pa.array(escaped, texts.type))
        if escaped
        else texts
    )


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _build_package_parts(sheet_names: list[str], has_dates: bool) -> dict[str, str]:
    def render_relationships(types_by_target: dict[str, str]) -> str:
        relationships = [
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (target, rel_type) in enumerate(types_by_target.items(), 1)
        ]
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(relationships)}</Relationships>'

    members = {
        f"worksheets/sheet{n}.xml": "worksheet" for n in range(1, len(sheet_names) + 1)
    }
    members |= {"styles.xml": "styles"} if has_dates else {}
    part_types = {"workbook.xml": "sheet.main", **members}
    content_types = [
        f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
    ] + [
        f'<Override PartName="/xl/{member}" ContentType="{_SPREADSHEET_CONTENT_TYPE}.{part_type}+xml"/>'
        for member, part_type in part_types.items()
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(sheet_names, 1)
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">{"".join(content_types)}</Types>',
        "_rels/.rels": render_relationships({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(members),
        **({"xl/styles.xml": _STYLES_XML} if has_dates else {}),
    }
