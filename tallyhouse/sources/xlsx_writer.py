"""Encode Arrow batches as an XLSX workbook inside a task, using vectorized column operations.

Spreadsheets store numbers to 15 digits, and timestamps to the millisecond from March 1900 onward.
Values outside those limits are written as text, so every value round-trips unchanged.
"""

import re
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.sources.xlsx_reader import EXCEL_EPOCH, column_name

_EXACT_DIGITS = 15
_MIN_DATE = datetime(1900, 3, 1)
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Illegal XML characters are escaped as _xHHHH_, as is the leading underscore of text resembling an escape.
_ILLEGAL_XML_CHARS = "[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f￾￿]"
_NEEDS_OOXML_ESCAPE = re.compile(f"{_ILLEGAL_XML_CHARS}|_(?=x[0-9A-Fa-f]{{4}})")

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PATH = "xl/worksheets/sheet1.xml"

# Static OOXML package parts that accompany the worksheet. Cell style 1 is the datetime format.
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>
<Override PartName="/{_SHEET_PATH}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NS}">
<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>
<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
<fills count="1"><fill><patternFill patternType="none"/></fill></fills>
<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs>
</styleSheet>""",
}


def write_workbook(
    stream: BinaryIO, header: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> int:
    """Stream a header and the batches into a workbook and return the number of data rows written."""
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in _FIXED_PARTS.items():
            archive.writestr(name, _PROLOG + xml)
        with archive.open(_SHEET_PATH, "w") as sheet:
            sheet.write(f'{_PROLOG}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
            sheet.write(
                _render_rows([pa.array([name]) for name in header], first_row=1)
            )
            row_count = 0
            for batch in batches:
                sheet.write(_render_rows(batch.columns, first_row=row_count + 2))
                row_count += batch.num_rows
            sheet.write(b"</sheetData></worksheet>")
    return row_count


def _render_rows(columns: Sequence[pa.Array], first_row: int) -> bytes:
    row_numbers = pa.array(np.arange(first_row, first_row + len(columns[0]))).cast(
        pa.string()
    )
    cells = (
        _concat_strings(
            f'<c r="{column_name(index)}',
            row_numbers,
            '"',
            _render_cell_bodies(column),
            "</c>",
        )
        for index, column in enumerate(columns)
    )
    rows = _concat_strings(
        '<row r="', row_numbers, '">', *(cell.fill_null("") for cell in cells), "</row>"
    )
    return b"".join(rows.cast(pa.binary()).to_pylist())


def _render_cell_bodies(values: pa.Array) -> pa.Array:
    """Render the XML that follows each cell reference. Nulls stay null, so their cells are omitted."""
    strings = values.cast(pa.string())
    if pa.types.is_timestamp(values.type):
        micros = pc.subtract(values, pa.scalar(EXCEL_EPOCH, values.type)).cast(
            pa.int64()
        )
        days = pc.divide(pc.divide(micros, 1_000).cast(pa.float64()), 86_400_000)
        is_lossless = pc.and_(
            pc.greater_equal(values, _MIN_DATE), pc.ends_with(strings, "000")
        )
        typed_xml = _concat_strings(' s="1"><v>', days.cast(pa.string()), "</v>")
    elif pa.types.is_integer(values.type) or pa.types.is_decimal(values.type):
        is_lossless = pc.less_equal(pc.binary_length(strings), _EXACT_DIGITS)
        typed_xml = _concat_strings("><v>", strings, "</v>")
    else:
        return _render_text_cells(_escape_xml(strings))
    return (
        typed_xml
        if is_lossless.false_count == 0
        else pc.if_else(is_lossless, typed_xml, _render_text_cells(strings))
    )


def _render_text_cells(strings: pa.Array) -> pa.Array:
    """Render inline strings, which are never evaluated as formulas even if they start with '='."""
    return _concat_strings(
        ' t="inlineStr"><is><t xml:space="preserve">', strings, "</t></is>"
    )


def _escape_xml(strings: pa.Array) -> pa.Array:
    if pc.match_substring_regex(
        strings, f"{_ILLEGAL_XML_CHARS}|_x[0-9A-Fa-f]{{4}}"
    ).true_count:
        strings = pa.array(
            [text and _escape_ooxml(text) for text in strings.to_pylist()], pa.string()
        )
    for character, entity in _XML_ENTITIES.items():
        strings = pc.replace_substring(strings, character, entity)
    return strings


def _escape_ooxml(text: str) -> str:
    return _NEEDS_OOXML_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text)


def _concat_strings(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")
