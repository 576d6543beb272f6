"""Helpers for writing small test tables to a directory and comparing query results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse import schema
from tallyhouse.sql_files import load_sql

ALL_TABLES = (
    *schema.STORED_TABLES,
    schema.LANDED_FILES,
    schema.PAGED_FILES,
    schema.FEED_RECORDS,
    schema.ROSTER_ROWS,
    schema.ACCOUNT_REQUESTS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
    schema.MONEY: pa.decimal128(18, 2),
    schema.TIME: pa.timestamp("us"),
}
_STRING_PARSERS = {
    schema.MONEY: Decimal,
    schema.TIME: datetime.fromisoformat,
    "date": date.fromisoformat,
}


def make_arrow_table(table: schema.Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows. Missing columns are null; money, timestamps and dates may be strings."""

    def coerce_value(field, row):
        raw = row.get(field.name)
        needs_parsing = field.type in _STRING_PARSERS and isinstance(raw, str | int)
        return _STRING_PARSERS[field.type](raw) if needs_parsing else raw

    assert all(set(row) <= set(table.columns) for row in rows)
    return pa.table(
        {
            f.name: pa.array(
                [coerce_value(f, row) for row in rows], _ARROW_TYPES[f.type]
            )
            for f in table.fields
        }
    )


def make_df(spark, table: schema.Table, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all tables to the directory as Parquet and return its path. Unspecified tables are empty."""
    assert set(rows_by_table) <= {table.name for table in ALL_TABLES}
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table: schema.Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_values(df, *columns: str) -> list:
    """Collect the selected columns as tuples, or a single column as plain values, preserving row order."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_same_rows(df, expected: list[dict]) -> None:
    """Assert that the rows match, ignoring order. Columns omitted from an expected row must be null."""
    columns = df.columns

    def normalize(row):
        values = (row.get(name) for name in columns)
        return tuple(
            (
                round(v, 9)
                if isinstance(v, float)
                else tuple(v) if isinstance(v, list) else v
            )
            for v in values
        )

    assert all(set(row) <= set(columns) for row in expected)
    actual_counts = Counter(map(normalize, collect_rows(df)))
    expected_counts = Counter(map(normalize, expected))
    extra = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    assert extra[:3] == missing[:3] == []


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def run_duckdb_sql(data_dir: str, sql: str) -> list[dict]:
    cursor = connect_duckdb(data_dir).execute(sql)
    return [
        dict(zip((column[0] for column in cursor.description), row))
        for row in cursor.fetchall()
    ]


def run_reference_sql(query, data_dir: str) -> list[dict]:
    """Run the DuckDB reference SQL stored alongside the query and return its rows."""
    return run_duckdb_sql(
        data_dir, load_sql(query.__module__.split(".")[1], query.__name__)
    )


def assert_matches_sql(spark, query, data_dir: str) -> None:
    assert_same_rows(query(spark, data_dir), run_reference_sql(query, data_dir))
