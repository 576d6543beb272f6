"""Decode the first sheet of an XLSX workbook inside a task, using only the standard library."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

# Cell type codes. NO_VALUE covers missing cells, booleans and errors.
TEXT_CELL = "s"
NUMBER_CELL = "n"
DATE_CELL = "d"
NO_VALUE = "-"

MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
# Epoch of the 1900 date system, valid for dates after Excel's nonexistent leap day, 1900-02-29.
EXCEL_EPOCH = datetime(1899, 12, 30)

# A row's cell values as strings, plus a one-character type code per cell.
Row = tuple[list[str | None], str]

# Larger workbooks are read twice, to validate and then to stream, instead of being buffered in memory.
_BUFFERED_BYTES = 8 << 20
_READ_CHUNK_BYTES = 16 << 10
# Built-in date and time number formats (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_CANONICAL_NUMBER = re.compile(r"0|-?[1-9][0-9]*(?:\.[0-9]*[1-9])?")


class UnreadableWorkbook(Exception):
    """Raised when the content is not a complete, well-formed workbook."""


def try_read_rows(content: bytes | None) -> Iterable[Row] | None:
    """Return all rows of the first sheet, including the header, or None if any row is unreadable."""
    if content and len(content) > _BUFFERED_BYTES:
        return None if count_records(content) is None else _iter_sheet_rows(content)
    try:
        return list(_iter_sheet_rows(content))
    except UnreadableWorkbook:
        return None


def count_records(content: bytes | None) -> int | None:
    """Return the row count excluding the header, or None if the workbook is unreadable."""
    try:
        return max(sum(1 for _ in _iter_sheet_rows(content)) - 1, 0)
    except UnreadableWorkbook:
        return None


def column_name(index: int) -> str:
    """Convert a zero-based column index to Excel letters: 0 is A, 25 is Z, 26 is AA."""
    quotient, remainder = divmod(index, 26)
    return (column_name(quotient - 1) if quotient else "") + chr(ord("A") + remainder)


def _iter_sheet_rows(content: bytes | None) -> Iterator[Row]:
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            yield from _FirstSheetReader(archive).rows()
    except MemoryError:
        raise
    except Exception as exc:
        # Corrupt archives surface as zip, zlib, XML, lookup and value errors, among others.
        raise UnreadableWorkbook from exc


class _ColumnIndexCache(dict):
    def __missing__(self, letters: str) -> int:
        index = (
            sum(
                (ord(letter) - 64) * 26**n for n, letter in enumerate(reversed(letters))
            )
            - 1
        )
        if not 0 <= index < MAX_COLUMNS:
            raise ValueError(f"no such column: {letters}")
        self[letters] = index
        return index


class _FirstSheetReader:
    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        workbook_path = dict(self._links("").values())["officeDocument"]
        workbook = self._xml(workbook_path)
        relationships = self._links(workbook_path)
        part_paths = dict(relationships.values())
        self.ns = ns = workbook.tag.removesuffix("workbook")

        first_sheet = workbook.find(f"{ns}sheets/{ns}sheet")
        relationship_id = next(
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        _, self.path = relationships[relationship_id]
        self.strings = []
        if "sharedStrings" in part_paths:
            self.strings = [
                self._text(item)
                for item in self._each(part_paths["sharedStrings"], "sst", "si")
            ]
        self.date_styles = (
            self._date_styles(part_paths["styles"]) if "styles" in part_paths else set()
        )

    def rows(self) -> Iterator[Row]:
        """Yield every row up to the last one stored. Rows omitted from the file have no cells."""
        column_indices = _ColumnIndexCache()
        prev_row_number = 0
        for row in self._each(self.path, "sheetData", "row"):
            row_number = int(row.get("r", prev_row_number + 1))
            if not prev_row_number < row_number <= MAX_ROWS:
                raise ValueError(f"row {row_number} is out of place")
            yield from [([], "")] * (row_number - prev_row_number - 1)
            yield self._cells(row, column_indices)
            prev_row_number = row_number

    def _cells(
        self, row: ElementTree.Element, column_indices: _ColumnIndexCache
    ) -> Row:
        cell_values = []
        kinds = ""
        value_tag = f"{self.ns}v"
        inline_tag = f"{self.ns}is"
        for cell in row.findall(f"{self.ns}c"):
            if cell_ref := cell.get("r"):
                if num_skipped := column_indices[cell_ref.rstrip("0123456789")] - len(
                    cell_values
                ):
                    if num_skipped < 0:
                        raise ValueError(f"cell {cell_ref} is out of place")
                    cell_values += [None] * num_skipped
                    kinds += NO_VALUE * num_skipped
            raw_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            if raw_type == "n" and raw_value:
                if cell.get("s", "0") in self.date_styles:
                    text = _format_serial_date(raw_value)
                    kind = DATE_CELL
                else:
                    text = _format_number(raw_value)
                    kind = NUMBER_CELL
            elif raw_type == "s" and raw_value:
                text = self.strings[int(raw_value)]
                kind = TEXT_CELL
            elif (
                raw_type == "inlineStr" and (item := cell.find(inline_tag)) is not None
            ):
                text, kind = self._text(item), TEXT_CELL
            else:
                text = (
                    _unescape_ooxml(raw_value)
                    if raw_type == "str" and raw_value
                    else None
                )
                kind = TEXT_CELL
            cell_values.append(text)
            kinds += NO_VALUE if text is None else kind
        return cell_values, kinds

    def _text(self, item: ElementTree.Element) -> str:
        """Return a string item's plain text, or its concatenated rich text runs."""
        text = item.findtext(f"{self.ns}t")
        if text is None:
            text = "".join(
                run.findtext(f"{self.ns}t", "") for run in item.findall(f"{self.ns}r")
            )
        return _unescape_ooxml(text) if "_x" in text else text

    def _date_styles(self, path: str) -> set[str]:
        styles, ns = self._xml(path), self.ns
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.findall(f"{ns}numFmts/{ns}numFmt"):
            symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
            is_date_format[int(custom_format.get("numFmtId"))] = bool(
                re.search("(?i)[ymdhs]", symbols)
            )
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.findall(f"{ns}cellXfs/{ns}xf")
        )
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _links(self, part_path: str) -> dict[str, tuple[str, str]]:
        """Return a part's OOXML relationships as a mapping of id to (type, path in the archive)."""
        folder, name = posixpath.split(part_path)
        return {
            relationship.get("Id"): (
                posixpath.basename(relationship.get("Type", "")),
                posixpath.normpath(
                    posixpath.join("/", folder, relationship.get("Target"))
                ).lstrip("/"),
            )
            for relationship in self._xml(
                posixpath.join(folder, "_rels", f"{name}.rels")
            )
        }

    def _xml(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(path))

    def _each(self, path: str, parent: str, name: str) -> Iterator[ElementTree.Element]:
        """Yield the `name` elements under `parent`, parsing incrementally to limit memory use."""
        builder = ElementTree.TreeBuilder()
        root = builder.start("part", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.archive.open(path) as stream:
            while chunk := stream.read(_READ_CHUNK_BYTES):
                parser.feed(chunk)
                if (items := root.find(f".//{self.ns}{parent}")) is not None:
                    yield from (
                        item for item in items[:-1] if item.tag == self.ns + name
                    )
                    del items[:-1]
        parser.close()
        yield from root.iterfind(f".//{self.ns}{parent}/{self.ns}{name}")


def _unescape_ooxml(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _format_number(raw_value: str) -> str | None:
    """Format a number in its shortest plain decimal notation without losing precision."""
    if _CANONICAL_NUMBER.fullmatch(raw_value):
        return raw_value
    number = Decimal(raw_value)
    if number.is_zero():
        return "0"
    if not number.is_finite() or abs(number.adjusted()) > 400:
        return None
    formatted = format(number, "f")
    return formatted.rstrip("0").rstrip(".") if "." in formatted else formatted


def _format_serial_date(raw_value: str) -> str | None:
    """Convert an Excel serial date (1900 system) to an ISO string, rounded to the nearest millisecond."""
    days = float(raw_value)
    try:
        timestamp = EXCEL_EPOCH + timedelta(
            milliseconds=round((days + (0 < days < 60)) * 86_400_000)
        )
    except (OverflowError, ValueError):
        return None
    return timestamp.isoformat(" ", "milliseconds")
