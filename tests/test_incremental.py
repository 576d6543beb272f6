"""Tests for incremental runs on one location: what each run reads and writes, and how conflicts are resolved."""

import json
import os
import re
import shutil
from datetime import date

import pytest
from tallyhouse.feeds import queries
from tallyhouse.feeds.landing import land_records
from tallyhouse.feeds.sync import SYNC_LOG, sync_responses
from tallyhouse.schema import (
    ACCOUNT_REQUESTS,
    ACCOUNT_TABLES,
    FEED_RECORDS,
    LANDED_FILES,
    LEDGER,
    ROSTER_ROWS,
    USERS,
    WALLETS,
)
from tallyhouse.sources.parts import id_range_start, in_ranges
from tallyhouse.sources.store import Tables
from tallyhouse.sources.workbooks import read_files
from tallyhouse.streaming.live_totals import current_totals, update_totals
from tallyhouse.streaming.table_sync import sync_tables
from tests.support.inputs import make_ledger_entry, record
from tests.support.tables import make_df, collect_values, write_tables

SPARSE_IDS = [-(2**63), -1, 1, 2, 70_000, 2**53 + 1, 2**63 - 1]


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    accounts = {
        table.name: [{"user_id": user_id} for user_id in SPARSE_IDS]
        for table in ACCOUNT_TABLES
    }
    ledger = [
        make_ledger_entry(1, "deposits", "1582-10-10", 5),
        make_ledger_entry(1, "deposits", "2024-01-01", 6),
    ]
    return Tables.open(
        spark, write_tables(tmp_path / "site", ledger_entries=ledger, **accounts)
    )


def sync_records(tables: Tables, *records: dict) -> Tables:
    return sync_tables(tables, make_df(tables.spark, FEED_RECORDS, list(records)))


def rewritten_ids(before: Tables, after: Tables, table) -> list[int]:
    old_paths = (
        before.folders[table.name].all
        if table.name in before.folders
        else [before.plain_path(table)]
    )
    new_paths = set(after.folders[table.name].all) - set(old_paths)
    return sorted(collect_values(after.spark.read.parquet(*new_paths), "user_id"))


def apply_retention(tables: Tables) -> None:
    for folder in tables.superseded_folders(keep=1):
        shutil.rmtree(folder.removeprefix("file:"))


def test_raw_files_are_applied_in_mtime_order_and_read_once(spark, tables, tmp_path):
    def write_raw_file(feed: str, name: str, mtime_offset: int, username: str) -> None:
        file = (
            tmp_path / f"raw/feed={feed}/package_id=10/query_day=2024-02-01/{name}.json"
        )
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            json.dumps([{"UserId": 1, "username": username, "balance": mtime_offset}])
        )
        os.utime(file, (1_700_000_000 + mtime_offset,) * 2)

    write_raw_file("withdrawals", "1", 1, "oldest" * 100)
    write_raw_file("wallet", "9", 3, "older")
    write_raw_file("wallet", "10", 4, "newest")
    tables = sync_responses(tables, read_files(spark, str(tmp_path / "raw")))
    write_raw_file("wallet", "late", 2, "first wallet")
    size_limited_session = spark.newSession()
    size_limited_session.conf.set("spark.sql.sources.binaryFile.maxLength", "200")
    tables = Tables.open(size_limited_session, tables.location)
    tables = sync_responses(
        tables, read_files(size_limited_session, str(tmp_path / "raw"))
    )
    assert collect_values(tables.read(USERS).filter("user_id = 1"), "username") == [
        "newest"
    ]
    assert collect_values(tables.read(WALLETS), "username", "balance") == [
        ("first wallet", 4)
    ]
    assert sorted(collect_values(tables.read(SYNC_LOG), "run")) == [1, 1, 1, 2]


def test_date_and_id_range_filters_are_pushed_down(tables, capsys):
    dfs_by_column = {
        "create_time": tables.read(LEDGER, [date(2024, 1, 1)]),
        "user_id": tables.read(USERS, ranges=[0]),
    }
    for column, df in dfs_by_column.items():
        df.explain("formatted")
        assert re.search(
            rf"PushedFilters: .*GreaterThanOrEqual\({column},", capsys.readouterr().out
        )


def test_filter_on_many_ranges_selects_exactly_the_matching_ids(spark):
    powers_df = spark.range(63).selectExpr("shiftleft(1L, int(id)) AS power")
    ids_df = powers_df.selectExpr(
        "explode(array(power - 1, power, -power, ~power)) AS user_id"
    )
    ranges = collect_values(
        ids_df.selectExpr("user_id", f"{id_range_start()} AS first"), "user_id", "first"
    )
    selected = sorted({start for _, start in ranges})[::2]
    assert collect_values(ids_df.filter(in_ranges(selected)), "user_id") == [
        user_id for user_id, start in ranges if start in selected
    ]


def test_sync_preserves_rows_dated_in_the_gregorian_cutover_gap(spark, tables):
    synced = sync_records(
        tables,
        record(
            1, "deposits", {"UserId": 2, "createTime": "1582-10-10 12:00", "amount": 7}
        ),
    )
    assert sorted(collect_values(synced.read(LEDGER), "amount")) == [5, 6, 7]


def test_landing_reads_only_affected_partitions(spark, tmp_path):
    other_partition = tmp_path / "feed=wallet/package_id=10/query_day=2020-01-01"
    other_partition.mkdir(parents=True)
    # This file is deliberately corrupt, so any job that reads it fails.
    (other_partition / "part.parquet").write_text("not Parquet")
    for _ in range(2):
        land_records(
            make_df(spark, FEED_RECORDS, [record(1, "wallet", "x")]), str(tmp_path)
        )
    assert (
        spark.read.parquet(
            str(other_partition.with_name("query_day=2024-02-01"))
        ).count()
        == 1
    )


def test_retention_preserves_files_read_by_the_totals_stream(spark, tables):
    def make_wallet_record(seq: int, user_id: int) -> dict:
        return record(seq, "wallet", {"UserId": user_id, "balance": seq})

    tables = sync_records(tables, make_wallet_record(10, 1), make_wallet_record(20, 2))
    tables = sync_records(
        update_totals(
            tables, make_df(spark, FEED_RECORDS, [make_wallet_record(100, 1)])
        ),
        make_wallet_record(100, 1),
    )
    apply_retention(tables)
    tables = update_totals(
        tables, make_df(spark, FEED_RECORDS, [make_wallet_record(200, 2)])
    )
    assert collect_values(current_totals(tables), "total_balance") == [300]
