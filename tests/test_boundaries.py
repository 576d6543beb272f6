"""Boundary tests with hand-written expected values, to catch bugs shared by a query and its reference SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.accounts import queries as accounts
from tallyhouse.dashboard import queries as dashboard
from tallyhouse.feeds import queries as feeds
from tallyhouse.payments import queries as payments
from tallyhouse.reports import queries as reports
from tallyhouse.streaming import queries as streaming
from tests.support.inputs import make_ledger_entry, record, make_request
from tests.support.tables import collect_values, write_tables


def make_user_rows(columns: str, rows: dict[int, tuple]) -> list[dict]:
    return [
        dict(zip(columns.split(), values), user_id=user_id)
        for user_id, values in rows.items()
    ]


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    """Write seven accounts, the last without satellite rows, plus orphaned satellite rows from a deleted account."""
    return write_tables(
        tmp_path_factory.mktemp("edges"),
        users=make_user_rows(
            "city user_status is_test create_time",
            {
                1: ("A", 0, 0, "2024-01-01 23:59:59.999999"),
                2: ("A", 1, 1, "2024-01-01"),
                3: ("a", 0, 1, "2024-01-02"),
                4: ("Unknown", 0, 0, None),
                5: (None, 1, 0, "2024-01-02"),
                6: (None, None, None, "2024-01-02"),
                7: ("B", 0, 0, "2024-01-01"),
            },
        ),
        user_financials=make_user_rows(
            "total_deposits total_withdrawals balance",
            {
                1: (5, "0.01", "0.01"),
                2: (5, 0, "0.02"),
                3: (0, None, None),
                4: (0, 9, 1),
                5: (0, -1, "-0.01"),
                6: (-2, 9, "-0.02"),
                99: (100, 100, 100),
            },
        ),
        user_devices=make_user_rows(
            "last_active_time",
            {
                1: ("2024-01-25",),
                2: ("2023-01-01",),
                3: ("2024-01-24 23:59:59",),
                4: (None,),
                6: ("2023-01-01",),
            },
        ),
        user_agents=make_user_rows(
            "agent_status", {1: (3,), 2: (7,), 3: (-1,), 4: (None,), 5: (3,), 99: (0,)}
        ),
        user_im=make_user_rows("im_customer", {3: (None,), 4: ("desk",)}),
        user_followup=make_user_rows(
            "flow_up_time next_flow_up_time",
            {
                1: (None, "2024-02-01"),
                2: (None, "2024-01-01"),
                3: ("2024-01-31", "2024-01-31 23:59:59"),
                4: ("2024-01-05", "2024-01-05"),
            },
        ),
        account_requests=[
            make_request(n, "delete", user_id)
            for n, user_id in enumerate([1, 1, 7, 99, None])
        ],
    )


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (reports.top_depositors, "user_id", [1, 2]),
        (reports.top_withdrawals, "user_id", [4, 6, 1]),
        (reports.zero_deposit_users, "user_id", [4, 5]),
        (
            reports.city_financials,
            "city user_count total_deposits avg_balance",
            [
                ("A", 2, 10, Decimal("0.02")),
                ("B", 1, 0, 0),
                ("Unknown", 1, 0, 1),
                ("a", 1, 0, 0),
                ("Unknown", 2, -2, Decimal("-0.02")),
            ],
        ),
        (
            reports.new_users_summary,
            "date new_users deposited total_deposits",
            [(date(2024, 1, 2), 3, 0, -2), (date(2024, 1, 1), 3, 2, 10)],
        ),
        (
            dashboard.agent_funnel,
            "status count",
            [("Unknown", 1), ("Not Applied", 1), ("Approved", 2), ("Unknown", 1)],
        ),
    ],
)
def test_ranked_results(spark, site, query, columns, expected):
    assert (
        collect_values(query(spark, site).orderBy("position"), *columns.split())
        == expected
    )


def test_user_detail_returns_one_row_per_existing_account(spark, site):
    details_df = accounts.user_detail(spark, site).orderBy("user_id")
    assert collect_values(details_df, "user_id", "total_deposits") == [
        (1, 5),
        (7, None),
    ]


def test_sync_overwrites_any_status_and_preview_reports_corrections(spark, tmp_path):
    def make_withdrawal(seq, user_id, **fields):
        return record(
            seq,
            "withdrawals",
            {"UserId": user_id, "createTime": "2024-01-01", "amount": 5} | fields,
        )

    site = write_tables(
        tmp_path,
        ledger_entries=[
            make_ledger_entry(
                n, "withdrawals", "2024-01-01", 5, str(n), update_time="2024-01-02"
            )
            for n in (1, 2, 3)
        ],
        feed_records=[
            make_withdrawal(1, 1, status=2, updateTime="2024-01-02"),
            make_withdrawal(2, 2, bankName="unused"),
            make_withdrawal(3, 3, status=3),
            make_withdrawal(4, 4, bankName="A Bank", status=0),
        ],
    )
    synced_df = feeds.sync_withdrawals(spark, site).orderBy("user_id")
    assert collect_values(
        synced_df, "username", "stored_status", "status", "is_new"
    ) == [
        (None, "1", "2", False),
        (None, "2", None, False),
        (None, "3", "3", False),
        ("A Bank", None, "0", True),
    ]
    corrections_df = feeds.ledger_corrections(spark, site).orderBy("user_id")
    assert collect_values(corrections_df, "user_id", "was_finished", "is_stale") == [
        (1, False, False),
        (2, True, True),
    ]


def test_stale_balance_check_compares_whole_seconds(spark, tmp_path):
    times_by_user = {
        1: ("00:00:02", "00:00:01"),
        2: ("00:00:01.9", "00:00:01.1"),
        3: ("00:00:01", None),
        4: (None, None),
    }
    records = [
        record(
            10 * user_id + n,
            "wallet",
            {"UserId": user_id, "balance": 3 * n, "updateTime": f"2024-02-01 {time}"},
        )
        for user_id, update_times in times_by_user.items()
        for n, time in enumerate(update_times)
    ]
    stale_df = feeds.wallet_stale_balances(
        spark, write_tables(tmp_path, feed_records=records)
    ).orderBy("user_id")
    assert collect_values(stale_df, "applied_seq", "newest_seq", "difference") == [
        (11, 10, 3),
        (31, 30, 3),
    ]


def test_cashout_window_bounds_are_inclusive(spark, tmp_path):
    times = ["00:10:00", "00:10:00", "00:10:01"]
    timestamps = [f"2024-02-02 {time}" for time in times] + [
        "2024-02-01 23:40:00",
        "2024-02-01 23:39:59",
    ]
    records = [
        record(
            n,
            "deposits" if n else "withdrawals",
            {"UserId": 1, "createTime": timestamp, "amount": 10**n},
        )
        for n, timestamp in enumerate(timestamps)
    ]
    alerts_df = streaming.stream_quick_cashouts(
        spark, write_tables(tmp_path, feed_records=records)
    )
    actual = collect_values(
        alerts_df, "deposit_count", "deposit_amount", "last_deposit_time"
    )
    assert actual == [(2, 1010, datetime(2024, 2, 2, 0, 10))]


def test_percentiles_preserve_decimal_precision_for_large_amounts(spark, tmp_path):
    amounts = [
        Decimal("-9999999999999999.99"),
        Decimal("99999999999999.99"),
        Decimal("9999999999999999.99"),
    ]
    ledger = [
        make_ledger_entry(1, "deposits", "2024-01-01", amount, channel=str(amount))
        for amount in amounts
    ]
    percentiles_df = payments.approx_amount_percentiles(
        spark, write_tables(tmp_path, ledger_entries=ledger)
    )
    assert sorted(collect_values(percentiles_df, "p50", "p99")) == list(
        zip(amounts, amounts)
    )
