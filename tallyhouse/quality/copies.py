"""Validate and copy the stored tables to another store, and profile columns to verify completeness."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.plans.parallelism import union_all
from tallyhouse.quality.constraints import require_valid
from tallyhouse.schema import (
    ACCOUNT_TABLES,
    DEPOSITS,
    LEDGER,
    MONEY,
    TEXT,
    TIME,
    WALLETS,
    WITHDRAWALS,
    Field,
    Table,
)
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.store import Tables

# In the target, each ledger feed is stored as a separate table.
LEDGERS = tuple(
    Table(
        feed,
        ("user_id", "create_time"),
        tuple(f for f in LEDGER.fields if f.name != "feed"),
    )
    for feed in (DEPOSITS, WITHDRAWALS)
)

_SLOT_BY_TYPE = {TEXT: "text", "bigint": "whole_number", MONEY: "money", TIME: "time"}


def copy_tables(tables: Tables, target: str | Database) -> dict[Table, DataFrame]:
    """Write the nine tables to a directory or database and return them as read back from the target.

    Nothing is written if any key is null or duplicated, or any string exceeds its length limit.
    """
    table_dfs = {table: tables.read(table) for table in (*ACCOUNT_TABLES, WALLETS)}
    table_dfs |= {
        table: tables.read(LEDGER).filter(f"feed = '{table.name}'") for table in LEDGERS
    }
    require_valid(table_dfs)
    if isinstance(target, Database):
        for table, df in table_dfs.items():
            target.write(table, df)
        return {table: target.read(table) for table in table_dfs}
    target_tables = Tables.open(tables.spark, target).publish(table_dfs)
    return {table: target_tables.read(table) for table in table_dfs}


def column_profiles(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the row count, null count and exact distinct count for each table and column.

    Columns are unpivoted to one narrow row per value and partially aggregated before the shuffle.
    Spark's default plan for multiple distinct counts would pad each value to the full table width.
    """
    columns = [(table, field) for table in table_dfs for field in table.fields]
    long_df = union_all(
        df.selectExpr(
            f"inline(array({', '.join(_cell_struct_sql(columns.index((table, f)), f) for f in table.fields)}))"
        )
        for table, df in table_dfs.items()
    )
    is_null = " AND ".join(f"{slot} IS NULL" for slot in _SLOT_BY_TYPE.values())
    counts_df = (
        long_df.groupBy(*long_df.columns)
        .count()
        .selectExpr("column_no", "count", f"{is_null} AS is_null")
    )
    # Ensure every column appears in the output, even if its table is empty.
    spine_df = long_df.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(columns) - 1})) AS column_no, 0L AS count"
    )
    metadata_sql = ", ".join(
        f"('{table.name}', '{f.name}', {table.fields.index(f) + 1})"
        for table, f in columns
    )
    return (
        union_all([counts_df, spine_df])
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(is_null, count, 0)) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
        )
        .selectExpr(
            f"inline(slice(array({metadata_sql}), column_no + 1, 1)) AS (table_name, column_name, ordinal)",
            "* EXCEPT (column_no)",
        )
    )


def _cell_struct_sql(column_no: int, field: Field) -> str:
    """Build SQL for a struct with one slot per type: the field's value in the matching slot, null elsewhere."""
    slot_type = field.type if field.type in _SLOT_BY_TYPE else "bigint"
    slots = (
        f"CAST({field.name if t == slot_type else 'NULL'} AS {t}) AS {slot}"
        for t, slot in _SLOT_BY_TYPE.items()
    )
    return f"struct({column_no} AS column_no, {', '.join(slots)})"
