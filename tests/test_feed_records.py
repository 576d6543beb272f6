from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.feeds import queries
from tallyhouse.feeds.landing import land_records, scan_day
from tallyhouse.schema import FEED_RECORDS, LEDGER, USERS, WALLETS
from tallyhouse.sources.store import Tables
from tests.support.feed_model import read_fields
from tests.support.inputs import make_ledger_entry, record
from tests.support.tables import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    read_rows,
    collect_rows,
    collect_values,
    write_tables,
)
from tests.support.values import parse_json


@pytest.mark.parametrize(
    ("query", "table"),
    [(queries.sync_wallet, WALLETS), (queries.discover_feed_users, USERS)],
)
def test_returned_and_written_rows_match_sql(spark, sample, tmp_path, query, table):
    expected = run_reference_sql(query, sample)
    assert_same_rows(query(spark, sample, str(tmp_path)), expected)
    output_tables = Tables.open(spark, str(tmp_path))
    assert list(output_tables.folders) == [table.name]
    assert_same_rows(
        output_tables.read(table),
        [{name: row[name] for name in table.columns} for row in expected],
    )


def test_sync_deposits_preserves_same_day_withdrawals(spark, sample, tmp_path):
    expected = run_reference_sql(queries.sync_deposits, sample)
    assert_same_rows(queries.sync_deposits(spark, sample, str(tmp_path)), expected)
    deposits = [
        {name: row.get(name, "deposits") for name in LEDGER.columns} for row in expected
    ]
    withdrawals = [
        row for row in read_rows(sample, LEDGER) if row["feed"] == "withdrawals"
    ]
    assert_same_rows(
        Tables.open(spark, str(tmp_path)).read(LEDGER), deposits + withdrawals
    )


def test_normalize_writes_accepted_and_rejected_rows(spark, sample, tmp_path):
    expected = run_reference_sql(queries.normalize_feed_records, sample)
    assert_same_rows(
        queries.normalize_feed_records(spark, sample, str(tmp_path)), expected
    )
    staging_df = Tables.open(spark, str(tmp_path)).result("staging_rows")
    raw_by_seq = {row["seq"]: row["record"] for row in read_rows(sample, FEED_RECORDS)}
    expected_rejects = [
        row | {"record": raw_by_seq[row["seq"]]}
        for row in expected
        if row["reject_reason"]
    ]
    assert_same_rows(
        staging_df.filter("outcome = 'rejected'").drop("outcome"), expected_rejects
    )
    (accepted_wallet_dir,) = tmp_path.glob(
        "staging_rows/*/outcome=accepted/feed=wallet"
    )
    expected_seqs = [
        row["seq"]
        for row in expected
        if row["feed"] == "wallet" and not row["reject_reason"]
    ]
    assert sorted(
        collect_values(spark.read.parquet(str(accepted_wallet_dir)), "seq")
    ) == sorted(expected_seqs)


def test_normalize_handles_edge_case_records(spark, tmp_path):
    status_header = (
        "0 Under review, 1 Payment processing, 2 Completed, 3 Rejected, 4 Failed"
    )
    # The malformed records are synthetic test data.
    cases = [
        ("deposits", '{"RechargeAmount": 0, "amount": 7}', "amount", 7),
        (
            "deposits",
            '{"RechargeAmount": -0.0e1, "amount": "", "rechargeAmount": 2.675}',
            "amount",
            Decimal("2.68"),
        ),
        ("deposits", '{"RechargeAmount": "0", "amount": 7}', "amount", 0),
        ("deposits", '{"RechargeAmount": " ", "amount": 7}', "amount", 0),
        (
            "deposits",
            '{"RechargeAmount": true, "amount": [1], "rechargeAmount": 1e2}',
            "amount",
            100,
        ),
        ("deposits", '{"status": 0, "state": 0.00}', "status", "0"),
        ("deposits", '{"status": "true", "state": 1}', "status", "true"),
        ("deposits", '{"status": {"a": 1}, "state": "[1]"}', "status", "[1]"),
        ("withdrawals", f'{{"{status_header}": 0}}', "status", None),
        (
            "withdrawals",
            '{"username": null, "bankName": " A Bank "}',
            "username",
            "A Bank",
        ),
        ("wallet", '{"Game Name": " nan ", "username": "unseen"}', "username", None),
        ("wallet", '{"userPhone": 555.0}', "phone", "555"),
        ("wallet", '{"userPhone": 5.55e11}', "phone", "555000000000"),
        ("wallet", '{"userPhone": 1e-7}', "phone", "0.0000001"),
        ("wallet", '{"userPhone": "5.0E3"}', "phone", "5.0E3"),
        (
            "wallet",
            '{"UserId": 1, "UserId": 9007199254740993.5, "userid": 3}',
            "user_id",
            9007199254740993,
        ),
        ("wallet", '{"UserId": "0", "userId": 4}', "user_id", None),
        ("wallet", '{"UserId": 4} trailing', "user_id", None),
        ("wallet", '{"UserId": 4}, {"UserId": 5}', "user_id", None),
        ("wallet", '[{"UserId": 4}]', "user_id", None),
        ("wallet", None, "user_id", None),
    ]
    records = [
        record(seq, feed, raw_json) for seq, (feed, raw_json, _, _) in enumerate(cases)
    ]
    input_dir = write_tables(tmp_path, feed_records=records + records[:3])
    rows = collect_rows(queries.normalize_feed_records(spark, input_dir).orderBy("seq"))
    for (feed, raw_json, column, expected), row in zip(cases, rows, strict=True):
        assert row[column] == expected, raw_json
        assert read_fields(parse_json(raw_json), feed).items() <= row.items(), raw_json


def test_same_second_deposits_keep_first_channel_and_last_amount(spark, tmp_path):
    def make_deposit(seq, user_id, seconds, **fields):
        return record(
            seq,
            "deposits",
            {"UserId": user_id, "createTime": f"2024-02-01 10:00:{seconds}"} | fields,
        )

    input_dir = write_tables(
        tmp_path,
        ledger_entries=[
            make_ledger_entry(
                2,
                "deposits",
                "2024-02-01 10:00",
                5,
                channel="kept",
                update_time="2024-02-02",
            )
        ],
        feed_records=[
            make_deposit(2, 1, "00.9", amount=20, channel="B"),
            make_deposit(1, 1, "00.1", amount=10, channel="A"),
            *[make_deposit(3, 2, "00", channel="C")] * 2,
        ],
    )
    ledger_df = queries.sync_deposits(spark, input_dir).orderBy("user_id")
    actual = collect_values(
        ledger_df, "amount", "channel", "status", "update_time", "is_new", "records"
    )
    assert actual == [(20, "A", None, None, True, 2), (0, "kept", None, None, False, 1)]


def test_payment_keys_collide_only_within_same_fetch(spark, tmp_path):
    def make_deposit(seq, user_id, fetched_at):
        fields = {"UserId": user_id, "createTime": "2024-02-01 10:00", "amount": seq}
        return record(seq, "deposits", fields, fetched_at=f"2024-02-01 {fetched_at}")

    colliding_records = [make_deposit(1, 1, "10:20"), make_deposit(2, 1, "10:20")]
    refetched_records = [
        make_deposit(3, 2, "10:20"),
        make_deposit(3, 2, "10:20"),
        make_deposit(4, 2, "10:40"),
    ]
    duplicate_records = [
        make_deposit(5, 3, "10:20"),
        make_deposit(5, 3, "10:20") | {"seq": 6},
    ]
    cross_package_records = [
        make_deposit(7, 4, "10:20"),
        make_deposit(8, 4, "10:20") | {"package_id": 11},
    ]
    input_dir = write_tables(
        tmp_path,
        feed_records=colliding_records
        + refetched_records
        + duplicate_records
        + cross_package_records,
    )
    collisions_df = queries.same_second_payments(spark, input_dir).orderBy("user_id")
    actual = collect_values(
        collisions_df, "user_id", "payments", "repeats", "kept_amount", "lost_amount"
    )
    assert actual == [(1, 2, 0, 2, 1), (3, 1, 1, 5, 0)]


def test_landing_is_idempotent_and_scan_day_prunes_partitions(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    day = date(2024, 2, 1)
    first_batch = [
        record(5, "wallet", "b"),
        record(5, "wallet", "b"),
        record(6, "wallet", "x", package_id=11),
    ]
    for records in (
        first_batch,
        [*first_batch, record(2, "wallet", None), record(9, "wallet", "b")],
    ):
        land_records(make_df(spark, FEED_RECORDS, records), landing_dir)

    scanned_df = scan_day(spark, landing_dir, "wallet", day)
    assert sorted(collect_values(scanned_df, "position", "seq", "record")) == [
        (1, 2, None),
        (2, 5, "b"),
        (3, 9, "b"),
    ]
    assert all("package_id=10" in path for path in scanned_df.inputFiles())
    assert sorted(
        collect_values(scan_day(spark, landing_dir, "wallet", day, max_rows=2), "seq")
    ) == [2, 5]
    assert scan_day(spark, landing_dir, "deposits", day).isEmpty()


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [(1, "wallet", 10), (1, "deposits", 10), (2, "wallet", 10)],
        [(1, "wallet", 10), (1, "wallet", None)],
        [(None, "wallet", 10), (None, "wallet", 11)],
        [
            (None, "wallet", 10),
            (None, "wallet", 10),
            (1, "wallet", None),
            (1, "wallet", None),
        ],
        [
            (1, None, 10),
            (2, None, 11),
            (3, "", 10),
            (4, "", 11),
            *((seq, "wallet", 10) for seq in range(5, 30)),
        ],
    ],
)
def test_landing_deduplicates_by_seq_with_conflicting_rows_or_null_keys(
    spark, tmp_path, keys
):
    records = [
        record(n, feed, None, package_id=package_id) | {"seq": seq}
        for n, (seq, feed, package_id) in enumerate(keys)
    ]
    land_records(make_df(spark, FEED_RECORDS, records), str(tmp_path))
    landed_seqs = collect_values(
        spark.read.schema(FEED_RECORDS.ddl).parquet(str(tmp_path)), "seq"
    )
    assert sorted(landed_seqs, key=str) == sorted({seq for seq, _, _ in keys}, key=str)
