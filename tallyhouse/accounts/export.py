"""Spreadsheet export of all accounts."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_first

from tallyhouse.accounts.view import account_view
from tallyhouse.plans.parallelism import default_parallelism, spread
from tallyhouse.plans.staging import stage_with_metrics
from tallyhouse.schema import ACCOUNT_TABLES, ACCOUNT_VIEW, USERS
from tallyhouse.sources.store import TableFolders, Tables
from tallyhouse.sources.task_files import whole_file
from tallyhouse.sources.workbooks import (
    ROWS_PER_WORKBOOK,
    read_files,
    read_sheet_rows,
    workbook_name,
    write_workbooks,
)
from tallyhouse.sources.xlsx_writer import write_workbook

_WORKBOOKS_KEY = "workbooks"
_INDEX_KEY = "workbook_index"
_SOURCE_KEY = "exported_tables"
_MIN_ROWS_PER_TASK = 1_000


def export_accounts(
    tables: Tables, export_folder: str, rows_per_workbook: int = ROWS_PER_WORKBOOK
) -> Tables:
    """Write the account view to workbooks, sorted newest signup first across the files in name order.

    The workbooks are written to a new folder and replace the previous export only once all are complete;
    `get_workbook_folder` returns the current folder. An index stores each workbook's row count.
    """
    export = Tables.open(tables.spark, export_folder)
    folder = export.new_folder(_WORKBOOKS_KEY)
    # Write a header-only workbook in case the export is empty; it is overwritten if there are any rows.
    with whole_file(f"{folder}/{workbook_name(0, 0)}") as stream:
        write_workbook(stream, ACCOUNT_VIEW.columns, [])
    # Stage the view because range partitioning samples the rows, which would run the joins twice.
    view_df, metrics = stage_with_metrics(
        account_view(tables, users=spread(tables.read(USERS), "user_id")),
        accounts="count(*)",
    )
    num_accounts = metrics["accounts"]
    sort_keys = (desc_nulls_first("create_time"), "user_id")
    num_partitions = max(
        ceil(num_accounts / rows_per_workbook),
        min(default_parallelism(tables.spark), 1 + num_accounts // _MIN_ROWS_PER_TASK),
    )
    sorted_df = view_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return export.publish(
        overwrite={_INDEX_KEY: write_workbooks(sorted_df, folder, rows_per_workbook)},
        filled={_WORKBOOKS_KEY: TableFolders([folder])},
        notes={_SOURCE_KEY: tables.fingerprint(ACCOUNT_TABLES)},
    )


def export_if_changed(tables: Tables, export_folder: str) -> Tables:
    """Rebuild the export unless its stored fingerprint matches the current account tables."""
    export = Tables.open(tables.spark, export_folder)
    if export.notes.get(_SOURCE_KEY) == tables.fingerprint(ACCOUNT_TABLES):
        return export
    return export_accounts(tables, export_folder)


def get_workbook_folder(export: Tables) -> str:
    """Return the folder containing the export's workbooks."""
    return export.folders[_WORKBOOKS_KEY].whole[0]


def read_export(export: Tables) -> DataFrame:
    """Read the exported workbooks, cast them to the account view schema and add a 1-based `position`."""
    offsets_df = export.result(_INDEX_KEY).selectExpr(
        "workbook",
        "sum(row_count) OVER (ORDER BY workbook) - row_count + 1 AS first_position",
    )
    files_df = read_files(
        export.spark, get_workbook_folder(export), "*.xlsx"
    ).selectExpr("substring_index(file_id, '/', -1) AS workbook", "content")
    rows = read_sheet_rows(
        files_df.join(offsets_df, "workbook").drop("workbook"), with_header=False
    )
    return rows.selectExpr(
        "first_position + row_no AS position",
        *(
            f"CAST(get(cells, {i}) AS {field.type}) AS {field.name}"
            for i, field in enumerate(ACCOUNT_VIEW.fields)
        ),
    )
