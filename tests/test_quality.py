import uuid

import pytest

from tallyhouse.quality import queries
from tallyhouse.quality.constraints import ConstraintViolation
from tallyhouse.quality.copies import LEDGERS, copy_tables
from tallyhouse.schema import ACCOUNT_TABLES, LEDGER, WALLETS
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.store import Tables
from tests.support.inputs import make_ledger_entry
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
    read_rows,
    collect_values,
    write_tables,
)


def read_input_tables(folder: str) -> dict:
    entries = read_rows(folder, LEDGER)
    ledgers = {
        t: [{c: row[c] for c in t.columns} for row in entries if row["feed"] == t.name]
        for t in LEDGERS
    }
    return {
        table: read_rows(folder, table) for table in (*ACCOUNT_TABLES, WALLETS)
    } | ledgers


@pytest.fixture
def awkward_site(tmp_path) -> str:
    return write_tables(
        tmp_path / "site",
        users=[
            {"user_id": n * 2**40, "city": city}
            for n, city in enumerate(["", None, "a", "a ", "A", "Žór 🎲"])
        ],
        ledger_entries=[
            make_ledger_entry(
                1, "deposits", "2024-01-10 02:30:00.000001", "9999999999999999.99"
            ),
            make_ledger_entry(
                1, "deposits", "2024-01-10 02:30:00", "9999999999999999.98"
            ),
        ],
    )


@pytest.fixture
def broken_site(tmp_path) -> str:
    return write_tables(
        tmp_path / "site",
        users=[
            {"user_id": 1},
            {"user_id": 1},
            {"user_id": 1},
            {"user_id": None, "phone": "5" * 21},
        ],
        user_agents=[
            {"user_id": n, "inviter_user_id": inviter}
            for n, inviter in ((1, 7), (2, 7), (None, 0))
        ],
        ledger_entries=[make_ledger_entry(5, "deposits", "2024-01-01", 1)] * 2
        + [make_ledger_entry(1, "deposits", None, 1)] * 2,
        roster_rows=[
            {"row_no": n, "cells": cells}
            for n, cells in enumerate([[], ["x"], ["7"], [" 7.9"]])
        ],
    )


def test_integrity_check_matches_reference_sql(spark, sample):
    assert_matches_sql(spark, queries.integrity_check, sample)


def test_key_violations_are_counted_and_reported(spark, broken_site, tmp_path):
    counts_df = queries.integrity_check(spark, broken_site, str(tmp_path / "out"))
    assert_same_rows(counts_df, run_reference_sql(queries.integrity_check, broken_site))
    violations_df = Tables.open(spark, str(tmp_path / "out")).result("violations")
    report = collect_values(violations_df, "table_name", "rule", "key", "rows")
    assert ("users", "duplicate_key", '{"user_id":1}', 2) in report
    assert ("user_agents", "unknown_inviter", '{"user_id":7}', 2) in report


def test_column_profiles_of_copied_tables_match_the_source(spark, sample, awkward_site):
    for folder in (sample, awkward_site):
        expected = [
            {
                "table_name": table.name,
                "column_name": name,
                "ordinal": ordinal,
                "row_count": len(rows),
            }
            | {
                "null_count": values.count(None),
                "distinct_count": len(set(values) - {None}),
            }
            for table, rows in read_input_tables(folder).items()
            for ordinal, name in enumerate(table.columns, 1)
            for values in [[row[name] for row in rows]]
        ]
        assert_same_rows(queries.table_io(spark, folder), expected)


def test_key_and_length_violations_abort_copy_before_writing(
    spark, broken_site, tmp_path
):
    with pytest.raises(ConstraintViolation) as exc_info:
        queries.table_io(spark, broken_site, str(tmp_path / "out"))
    for message in (
        "users: duplicate_key in 2",
        "users: null_key in 1",
        "over-long phone",
        "deposits: null_key",
    ):
        assert message in str(exc_info.value)
    assert not (tmp_path / "out").exists()


def test_jdbc_round_trip_preserves_all_values(spark, awkward_site, tmp_path):
    # Derby ships with Spark and runs inside its JVM, in memory.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    database = Database(spark, url, connections=2, declares_limits=False)
    expected = read_input_tables(awkward_site)
    for table, df in copy_tables(Tables.open(spark, awkward_site), database).items():
        assert_same_rows(df, expected[table])
