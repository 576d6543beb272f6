"""Helpers to build and read XLSX workbooks independently of the code under test."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_EXCEL_EPOCH = datetime(1899, 12, 30)


def workbook(*rows: list) -> bytes:
    """Build a workbook from rows of strings, numbers, datetimes and booleans. None omits the cell."""
    shared_strings = []

    def build_cell_xml(column_index, row_number, value):
        cell_ref = (
            (chr(64 + column_index // 26) if column_index >= 26 else "")
            + chr(65 + column_index % 26)
            + str(row_number)
        )
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, datetime):
            return f'<c r="{cell_ref}" s="1"><v>{(value - _EXCEL_EPOCH) / timedelta(days=1)}</v></c>'
        if isinstance(value, bool):
            return f'<c r="{cell_ref}" t="b"><v>{int(value)}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    rows_xml = "".join(
        f'<row r="{row_number}">{"".join(build_cell_xml(n, row_number, value) for n, value in enumerate(row))}</row>'
        for row_number, row in enumerate(rows, 1)
    )
    return workbook_from_xml(rows_xml, "".join(shared_strings))


def workbook_from_xml(rows: str, strings: str = "") -> bytes:
    """Build a workbook from raw row XML and shared string XML.

    The first sheet is stored as sheet2.xml. Styles 1 and 2 are date formats; style 3 is not.
    """

    def build_relationships_xml(**targets):
        rel_types = {
            "book": "officeDocument",
            "first": "worksheet",
            "second": "worksheet",
        }
        relationships = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_types.get(rel_id, rel_id)}" Target="{target}"/>'
            for rel_id, target in targets.items()
        )
        return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{"".join(relationships)}</Relationships>'

    parts = {
        "_rels/.rels": build_relationships_xml(book="xl/workbook.xml"),
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>
            <sheet name="Data" sheetId="2" r:id="first"/><sheet name="Notes" sheetId="1" r:id="second"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            second="worksheets/sheet1.xml",
            first="/xl/worksheets/sheet2.xml",
            styles="styles.xml",
            sharedStrings="sharedStrings.xml",
        ),
        "xl/styles.xml": f"""<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="[$-409]d/m/yy"/>
            <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>
            <xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{strings}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData><row/><row/></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def read_sheet_values(
    content: bytes | None,
) -> list[dict[int, str | Decimal | datetime]] | None:
    """Read the first sheet of a simple workbook as one dict per row, keyed by column index.

    Return None if the content is not a ZIP archive.
    """
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        part = "xl/" + part.removeprefix("/xl/")
        return (
            minidom.parse(archive.open(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element):
        return "".join(
            getattr(child, "data", None) or get_text(child)
            for child in element.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    styles = find_elements("styles.xml", "cellXfs")[0].getElementsByTagName("xf")

    def parse_cell_value(cell):
        if cell.getAttribute("t"):
            return {
                "s": lambda: shared_strings[int(get_text(cell))],
                "inlineStr": lambda: get_text(cell),
                "b": lambda: None,
            }[cell.getAttribute("t")]()
        if styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId") in (
            "22",
            "164",
        ):
            return _EXCEL_EPOCH + timedelta(
                milliseconds=round(Decimal(get_text(cell)) * 86_400_000)
            )
        return Decimal(get_text(cell))

    def get_column_index(cell):
        letters = re.match("[A-Z]+", cell.getAttribute("r"))[0].rjust(2, "@")
        return 26 * (ord(letters[0]) - 64) + ord(letters[1]) - 65

    rows = find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "row"
    )
    return [
        {get_column_index(cell): parse_cell_value(cell) for cell in row.childNodes}
        for row in rows
    ]
