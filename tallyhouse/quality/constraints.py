"""Batch validation of key, foreign key and length constraints, which Parquet does not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.cleansing import parse_id
from tallyhouse.functions.json_values import json_object
from tallyhouse.functions.sql_text import literals
from tallyhouse.plans.parallelism import union_all
from tallyhouse.roster.cells import bare_cell
from tallyhouse.schema import AGENTS, ROSTER_ROWS, STORED_TABLES, USER_ID, USERS, Table
from tallyhouse.sources.store import Tables

# The user IDs parsed from the first column of an incoming roster.
_ROSTER_IDS = Table(ROSTER_ROWS.name, ("user_id",), (USER_ID,))
_KEY_RULES = ("null_key", "duplicate_key")


class ConstraintViolation(ValueError):
    """Raised when rows violate their table's key or string length constraints."""


def require_valid(table_dfs: Mapping[Table, DataFrame]) -> None:
    """Raise ConstraintViolation if any table has a null or duplicate key, or a string over its length limit."""
    violation_dfs = [_key_violations(table, df) for table, df in table_dfs.items()]
    violation_dfs += [
        _length_violations(t, df)
        for t, df in table_dfs.items()
        if any(f.limit for f in t.fields)
    ]
    counts_df = (
        union_all(violation_dfs)
        .groupBy("table_name", "rule")
        .agg(expr("sum(rows) AS rows"))
    )
    # Safe to collect: there is at most one row per table and rule.
    if failed_rules := sorted(counts_df.collect()):
        raise ConstraintViolation(
            "; ".join(f"{t}: {rule} in {n} rows" for t, rule, n in failed_rules)
        )


def violations(tables: Tables, roster_df: DataFrame) -> DataFrame:
    """Return each violating key as JSON, with its table, the violated rule and the number of `rows`.

    For 'no_user' and 'unknown_inviter', the key is the ID missing from the users table. Rows are
    aggregated by ID before the join, so a hot key is looked up only once.
    """
    foreign_key_dfs = [
        tables.read(table).selectExpr(
            f"'{table.name}' AS table_name", "'no_user' AS rule", "user_id"
        )
        for table in STORED_TABLES
        if table is not USERS
    ]
    foreign_key_dfs.append(
        tables.read(AGENTS)
        .filter("inviter_user_id <> 0")
        .selectExpr(
            f"'{AGENTS.name}' AS table_name",
            "'unknown_inviter' AS rule",
            "inviter_user_id AS user_id",
        )
    )
    orphans_df = (
        union_all(foreign_key_dfs)
        .groupBy("table_name", "rule", "user_id")
        .agg(expr("count(*) AS rows"))
        .join(tables.read(USERS), "user_id", "left_anti")
        .selectExpr("table_name", "rule", f"{json_object(['user_id'])} AS key", "rows")
    )
    table_dfs = _tables_to_validate(tables, roster_df)
    return union_all(
        [orphans_df, *(_key_violations(table, df) for table, df in table_dfs.items())]
    )


def violation_counts(
    tables: Tables, roster_df: DataFrame, violations_df: DataFrame
) -> DataFrame:
    """Return the `rows_checked` and `violations` counts for each table and rule."""
    row_count_dfs = (
        df.selectExpr("count(*) AS rows_checked").selectExpr(
            f"'{table.name}' AS table_name",
            f"explode(array{literals(_rules_for_table(table))}) AS rule",
            "*",
        )
        for table, df in _tables_to_validate(tables, roster_df).items()
    )
    return (
        union_all([*row_count_dfs, violations_df])
        .groupBy("table_name", "rule")
        .agg(
            expr("sum(rows_checked) AS rows_checked"),
            expr("coalesce(sum(rows), 0) AS violations"),
        )
    )


def _tables_to_validate(tables: Tables, roster_df: DataFrame) -> dict[Table, DataFrame]:
    raw_ids_df = roster_df.selectExpr(f"{bare_cell('get(cells, 0)')} AS text")
    stored_dfs = {table: tables.read(table) for table in STORED_TABLES}
    return {
        **stored_dfs,
        _ROSTER_IDS: raw_ids_df.selectExpr(f"{parse_id('text')} AS user_id"),
    }


def _rules_for_table(table: Table) -> tuple[str, ...]:
    if table in (USERS, _ROSTER_IDS):
        return _KEY_RULES
    return (
        (*_KEY_RULES, "no_user", "unknown_inviter")
        if table is AGENTS
        else (*_KEY_RULES, "no_user")
    )


def _key_violations(table: Table, rows: DataFrame) -> DataFrame:
    has_null = " OR ".join(f"{name} IS NULL" for name in table.key)
    return (
        rows.groupBy(*table.key)
        .count()
        .filter(f"count > 1 OR {has_null}")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"IF({has_null}, 'null_key', 'duplicate_key') AS rule",
            f"{json_object(table.key)} AS key",
            f"IF({has_null}, count, count - 1) AS rows",
        )
    )


def _length_violations(table: Table, rows: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN length({f.name}) > {f.limit} THEN 'over-long {f.name}'"
        for f in table.fields
        if f.limit
    )
    checked_df = rows.selectExpr(
        f"'{table.name}' AS table_name",
        f"CASE {when_clauses} END AS rule",
        "1L AS rows",
    )
    return checked_df.filter("rule IS NOT NULL")
