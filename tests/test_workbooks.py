from datetime import datetime
from decimal import Decimal

import pytest
from tallyhouse.accounts.queries import user_export
from tallyhouse.feeds.queries import workbook_ingest
from tallyhouse.schema import LANDED_FILES
from tallyhouse.sources import xlsx_reader
from tallyhouse.sources.store import Tables
from tallyhouse.sources.workbooks import write_workbooks
from tests.support.inputs import make_landed_file
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_values,
    write_tables,
)
from tests.support.values import is_blank
from tests.support.workbooks import read_sheet_values, workbook, workbook_from_xml

VALUE_COLUMNS = {str: "text_value", Decimal: "number_value", datetime: "time_value"}


def test_sample_cells_match_reference_reader(spark, sample, tmp_path):
    expected, unreadable_files = [], []
    for file in read_rows(sample, LANDED_FILES):
        if file["status_code"] != 200 or not (file["content"] or b"").startswith(b"PK"):
            continue
        if (sheet := read_sheet_values(file["content"])) is None:
            unreadable_files.append({"file_id": file["file_id"]})
            continue
        expected += [
            {
                "file_id": file["file_id"],
                "row_no": row_no,
                "column_no": column_no,
                "header": sheet[0].get(column_no),
            }
            | {
                VALUE_COLUMNS[type(value)]: (
                    float(value) if isinstance(value, Decimal) else value
                )
            }
            for row_no, row in enumerate(sheet[1:])
            for column_no, value in row.items()
            if not is_blank(value)
        ]
    assert_same_rows(workbook_ingest(spark, sample, str(tmp_path)), expected)
    assert_same_rows(
        Tables.open(spark, str(tmp_path)).result("unreadable_files"), unreadable_files
    )


def test_ingest_handles_sparse_cells_rich_text_formats_and_corrupt_files(
    spark, tmp_path
):
    edge_case_workbook = workbook_from_xml(
        """<row><c t="s"><v>0</v></c></row>
        <row r="4"><c t="s"><v>1</v></c><c t="b"><v>1</v></c><c t="e"><v>#DIV/0!</v></c>
          <c r="E4" s="2"><v>45000.5000000058</v></c><c s="3"><v>1.5E+1</v></c><c s="1"><v>59</v></c>
          <c t="str"><f>A1</f><v>12</v></c><c t="inlineStr"><is><t>N/A</t></is></c><c s="1"><v>1e9</v></c></row>""",
        "<si><t>name</t></si><si><r><t>a_x000D_</t></r><r><t>b</t></r><rPh><t>not this</t></rPh></si>",
    )
    # The corrupt files are synthetic: a truncated archive and a sheet with malformed XML after a valid row.
    malformed_workbook = workbook_from_xml("<row/><row><c><v>1</v></c></row><row><c>")
    files = [
        make_landed_file(1, "roster", edge_case_workbook),
        make_landed_file(2, "wallet", edge_case_workbook[:-30]),
        make_landed_file(3, "wallet", malformed_workbook),
    ]
    row_key = {"file_id": 1, "row_no": 2}
    assert_same_rows(
        workbook_ingest(spark, write_tables(tmp_path, landed_files=files)),
        [
            row_key | {"column_no": 0, "header": "name", "text_value": "a\rb"},
            row_key
            | {"column_no": 4, "time_value": datetime(2023, 3, 15, 12, 0, 0, 1000)},
            row_key | {"column_no": 5, "number_value": 15.0},
            row_key | {"column_no": 6, "time_value": datetime(1900, 2, 28)},
            row_key | {"column_no": 7, "text_value": "12"},
        ],
    )


def test_streamed_read_of_large_workbook_matches_buffered_read(monkeypatch):
    content = workbook(["a"], [1], [None, "b"])
    buffered_rows = xlsx_reader.try_read_rows(content)
    monkeypatch.setattr(xlsx_reader, "_BUFFERED_BYTES", 10)
    assert list(xlsx_reader.try_read_rows(content)) == buffered_rows
    assert xlsx_reader.try_read_rows(workbook_from_xml("<row/><row>")) is None


def test_export_overwrites_previous_output_even_when_empty(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    first_export_df = user_export(
        spark, write_tables(tmp_path / "one", users=[{"user_id": 1}]), export_dir
    )
    assert collect_values(first_export_df, "position", "user_id") == [(1, 1)]
    assert user_export(spark, write_tables(tmp_path / "none"), export_dir).isEmpty()


def test_rejects_rows_per_workbook_above_excel_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="1048575"):
        write_workbooks(spark.range(1), str(tmp_path), rows_per_workbook=1_048_576)
