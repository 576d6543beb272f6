"""Load rosters into the six account tables.

Loads are insert-only: each table receives the first roster row for every ID it does not yet contain,
and existing rows are never updated. Only new rows are written, so full or partial reruns are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.merge import first_per_key
from tallyhouse.plans.parallelism import broadcast_if_small, spread, union_all
from tallyhouse.plans.staging import staged, stage_with_metrics
from tallyhouse.roster.cells import typed_rows
from tallyhouse.schema import ACCOUNT_TABLES, TEXT, USER_ID, Field, Table
from tallyhouse.sources.parts import id_range_start
from tallyhouse.sources.store import Tables
from tallyhouse.sources.workbooks import read_files, read_sheet_rows

_LINEAGE_FIELDS = (
    Field("run", "int"),
    Field("source", TEXT),
    Field("row_no", "bigint"),
)

# Audit log of inserted rows: the target table, run, source file and row number.
LOADED = Table(
    "roster_loaded",
    ("run", "target", "user_id"),
    (Field("target", TEXT), USER_ID, *_LINEAGE_FIELDS),
    optional=True,
)
# Rejected input: an entire file ('unreadable_file') or a single row ('missing_id').
REJECTS = Table(
    "roster_rejects",
    ("run", "source", "row_no"),
    (*_LINEAGE_FIELDS, Field("reason", TEXT)),
    optional=True,
)

_RUNS = "roster_runs"


def import_folder(tables: Tables, folder: str, start: int = 0, end: int = 0) -> Tables:
    """Load the XLSX files in `folder` in filename order."""
    return import_workbooks(
        tables, read_files(tables.spark, folder, "*.xlsx"), start, end
    )


def import_workbooks(
    tables: Tables, files_df: DataFrame, start: int = 0, end: int = 0
) -> Tables:
    """Load the first sheet of each workbook in `content`, in `file_id` order. See `load_rows` for the row range."""
    rows = read_sheet_rows(
        spread(files_df.select("file_id", "content"), "file_id"), with_header=False
    )
    return _load(
        tables, rows.filter(f"NOT readable OR {_row_range_predicate(start, end)}")
    )


def load_rows(tables: Tables, rows: DataFrame, start: int = 0, end: int = 0) -> Tables:
    """Load one sheet's rows from `start` (inclusive) to `end` (exclusive); `end=0` means no upper bound.

    This allows a large roster to be loaded over several runs, or resumed from any earlier row if interrupted.
    """
    rows = spread(rows.filter(_row_range_predicate(start, end)), "row_no")
    return _load(
        tables,
        rows.selectExpr("*", "CAST(NULL AS string) AS file_id", "true AS readable"),
    )


def _row_range_predicate(start: int, end: int) -> str:
    if start < 0 or end < 0:
        raise ValueError("rows count from 0")
    return f"row_no >= {start}" + (f" AND row_no < {end}" if end else "")


def _load(tables: Tables, rows: DataFrame) -> Tables:
    run_id = tables.notes.get(_RUNS, 0) + 1
    lineage_exprs = (f"{run_id} AS run", "CAST(file_id AS string) AS source", "row_no")
    accounts_df, metrics = stage_with_metrics(
        typed_rows(rows, "file_id", "row_no", "readable"),
        rows="count(*)",
        ranges=f"collect_set({id_range_start()})",
    )
    rejects_df = accounts_df.filter("user_id IS NULL").selectExpr(
        *lineage_exprs, "IF(readable, 'missing_id', 'unreadable_file') AS reason"
    )

    # Track which tables already contain each ID in a bitmask, so one join covers all six tables.
    bits = {table: 1 << i for i, table in enumerate(ACCOUNT_TABLES)}
    ids_df = broadcast_if_small(
        accounts_df.select("user_id").distinct(), metrics["rows"]
    )
    existing_df = (
        union_all(
            tables.read(t, ranges=metrics["ranges"]).selectExpr(
                "user_id", f"{bits[t]} AS bit"
            )
            for t in bits
        )
        .join(ids_df, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(expr("bit_or(bit) AS held_by"))
    )
    deduped_df = first_per_key(
        accounts_df.filter("user_id IS NOT NULL"), ["user_id"], "file_id", "row_no"
    )
    insert_predicates = {
        table: f"coalesce(held_by, 0) & {bit} = 0" for table, bit in bits.items()
    }
    new_df = staged(
        deduped_df.join(existing_df, "user_id", "left").filter(
            " OR ".join(insert_predicates.values())
        )
    )

    insert_dfs = {
        table: new_df.filter(predicate)
        for table, predicate in insert_predicates.items()
    }
    target_exprs = (
        f"IF({predicate}, array('{t.name}'), array())"
        for t, predicate in insert_predicates.items()
    )
    audit_df = new_df.selectExpr(
        f"explode(concat({', '.join(target_exprs)})) AS target",
        "user_id",
        *lineage_exprs,
    )
    return tables.publish(
        append={**insert_dfs, LOADED: audit_df, REJECTS: rejects_df},
        notes={_RUNS: run_id},
    )
