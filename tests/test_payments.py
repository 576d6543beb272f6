import json
import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark import TaskContext

from tallyhouse.payments import queries
from tallyhouse.payments.delivery import deliver_ledgers
from tallyhouse.schema import LEDGER
from tallyhouse.sources.chunks import FolderReceiver
from tallyhouse.sources.store import Tables
from tests.support.inputs import make_ledger_entry
from tests.support.tables import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    collect_rows,
    run_duckdb_sql,
    collect_values,
    write_tables,
)


@pytest.fixture(scope="module")
def odd_site(tmp_path_factory) -> str:
    """Skewed ledger in which about half of the entries belong to one account.

    Timestamps include ties, fractional seconds and values earlier than the user's signup.
    """
    rng, entries = random.Random(5), {}
    for _ in range(500):
        created = datetime(2023, 12, 20) + timedelta(
            days=3 * rng.randrange(30), seconds=rng.randrange(4) * 0.6
        )
        key = (
            rng.choice([1, rng.randrange(9)]),
            rng.choice(["deposits", "withdrawals"]),
            created,
        )
        entries[key] = make_ledger_entry(
            *key,
            Decimal(rng.randrange(-500, 9000)) / 100,
            rng.choice(["2", "2", "2", "2 ", "0", "1", "3", "4", None]),
            channel=rng.choice(["card", "Card", None]),
            update_time=rng.choice(
                [
                    None,
                    *(
                        created + timedelta(0, s)
                        for s in (-1, 0, 1.5, rng.randrange(99))
                    ),
                ]
            ),
        )
    users = [
        {
            "user_id": n,
            "create_time": datetime(2023, 12, 20) + timedelta(days=9 * n),
            "is_test": [0, None, 1][n % 3],
        }
        for n in range(7)
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        ledger_entries=list(entries.values()),
        users=[*users, {"user_id": 7, "user_status": 1}],
        user_financials=[
            {"user_id": n, "total_deposits": 0, "total_withdrawals": 0, "balance": 5}
            for n in (1, 20, 21)
        ],
        wallet_details=[{"user_id": n, "balance": 5} for n in (20, 22)],
    )


def test_chunk_delivery_is_idempotent(spark, sample, tmp_path):
    expected = run_reference_sql(queries.batched_sink, sample)
    for _ in range(2):
        assert_same_rows(queries.batched_sink(spark, sample, str(tmp_path)), expected)

    accepted = {
        (row["feed"], str(row["chunk_no"])): row for row in expected if row["accepted"]
    }
    files = {
        (file.parent.name, file.stem): file
        for file in (tmp_path / "delivered").glob("*/*")
    }
    assert files.keys() == accepted.keys() and len(accepted) < len(expected)
    for key, file in files.items():
        chunk = json.loads(file.read_text(), parse_float=Decimal)
        assert {len(item) for item in chunk} == {8}
        assert sum(item["amount"] for item in chunk) == accepted[key]["amount"]
        assert chunk == sorted(
            chunk, key=lambda item: (item["create_time"], item["user_id"])
        )
    report = collect_rows(Tables.open(spark, str(tmp_path)).result("accepted_per_feed"))
    assert sum(row["accepted_rows"] for row in report) == sum(
        row["row_count"] for row in accepted.values()
    )


def test_task_retries_do_not_lose_or_duplicate_chunks(spark, odd_site, tmp_path):
    receiver = FolderReceiver(str(tmp_path))

    def fail_on_first_attempt(name, payload):
        receiver(name, payload)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")
        return True

    ledger_df = Tables.open(spark, odd_site).read(LEDGER)
    receipts = collect_rows(
        deliver_ledgers(ledger_df, fail_on_first_attempt, chunk_rows=25)
    )
    chunks = [json.loads(file.read_text()) for file in tmp_path.glob("*/*")]
    assert len(chunks) == len(receipts)
    assert (
        sum(map(len, chunks))
        == sum(receipt["accepted_rows"] for receipt in receipts)
        == ledger_df.count()
    )


@pytest.mark.parametrize("chunk_rows", [1, 3, 25])
def test_chunks_spanning_slices_are_sent_intact_exactly_once_with_nulls_and_duplicates(
    spark, tmp_path, as_if_large, chunk_rows
):
    def write_chunk_once(name, payload):
        with open(tmp_path / str(name).replace("/", "-"), "x") as file:
            file.write(payload)
        return name != "deposits/1"

    sorted_rows = [
        make_ledger_entry(None, "deposits", None, None),
        make_ledger_entry(7, "deposits", None, 1),
    ]
    sorted_rows += [
        make_ledger_entry(n // 2, "deposits", datetime(2024, 1, 1 + n // 6), n // 2)
        for n in range(99)
    ]
    ledger_df = make_df(
        spark,
        LEDGER,
        [make_ledger_entry(1, None, "2024-01-01", 5), *reversed(sorted_rows)],
    )
    receipts = collect_rows(
        deliver_ledgers(ledger_df, write_chunk_once, chunk_rows).orderBy(
            "feed", "chunk_no"
        )
    )

    chunks = [
        sorted_rows[offset : offset + chunk_rows]
        for offset in range(0, len(sorted_rows), chunk_rows)
    ]
    assert (receipts[0]["feed"], receipts[0]["accepted_rows"]) == (None, 1)
    for chunk_no, (receipt, chunk) in enumerate(zip(receipts[1:], chunks, strict=True)):
        sent = json.loads((tmp_path / f"deposits-{chunk_no}").read_text())
        assert [item["user_id"] for item in sent] == [row["user_id"] for row in chunk]
        times = [row["create_time"] for row in chunk if row["create_time"]]
        assert (receipt["first_time"], receipt["last_time"]) == (
            min(times, default=None),
            max(times, default=None),
        )
        assert (receipt["row_count"], receipt["amount"]) == (
            len(chunk),
            sum(row["amount"] or 0 for row in chunk),
        )
        assert receipt["accepted_rows"] == (0 if chunk_no == 1 else len(chunk))


def test_empty_ledger_delivers_no_chunks(spark, tmp_path):
    assert (
        collect_values(
            queries.batched_sink(
                spark, write_tables(tmp_path / "site"), str(tmp_path / "out")
            ),
            "feed",
        )
        == []
    )
    assert not (tmp_path / "out" / "delivered").exists()


@pytest.fixture(params=["large_sample", "odd_site"])
def site(request) -> str:
    return request.getfixturevalue(request.param)


def test_payer_estimates_are_within_5_percent(spark, site):
    exact_counts = run_duckdb_sql(
        site,
        """WITH paid AS (SELECT create_time::DATE AS day, user_id, count(*) AS n FROM ledger_entries GROUP BY ALL)
        SELECT day + age::INTEGER AS date, sum(n) FILTER (age = 0) AS entries,
            count(DISTINCT user_id) FILTER (age < 1) AS payers_1d,
            count(DISTINCT user_id) FILTER (age < 7) AS payers_7d, count(DISTINCT user_id) AS payers_30d
        FROM (SELECT *, unnest(range(30)) AS age FROM paid) GROUP BY date HAVING entries > 0 ORDER BY date""",
    )
    estimates = collect_rows(queries.approx_active_payers(spark, site).orderBy("date"))
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert (estimate.pop("date"), estimate["entries"]) == (
            exact.pop("date"),
            exact["entries"],
        )
        assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(spark, site):
    amounts_sql = """SELECT feed, channel, list(amount ORDER BY amount) AS a
        FROM ledger_entries WHERE status = '2' GROUP BY ALL"""
    amounts_by_group = {
        (row["feed"], row["channel"]): row["a"]
        for row in run_duckdb_sql(site, amounts_sql)
    }
    for row in collect_rows(queries.approx_amount_percentiles(spark, site)):
        amounts = amounts_by_group.pop((row["feed"], row["channel"]))
        assert row["entries"] == len(amounts)
        for percentile in (50, 90, 99):
            min_rank = bisect_left(amounts, row[f"p{percentile}"]) + 1
            max_rank = bisect_right(amounts, row[f"p{percentile}"])
            tolerance = 0.005 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(amounts)
                <= max_rank + tolerance
            )
    assert not amounts_by_group


def test_all_heavy_hitters_are_found_with_counts_within_tolerance(spark, site):
    counts_sql = """SELECT feed, date_trunc('month', create_time)::DATE AS month, user_id, count(*) AS n,
        sum(n) OVER (PARTITION BY feed, month) AS total FROM ledger_entries GROUP BY feed, month, user_id"""
    estimates = {
        tuple(row.values())[:3]: row
        for row in collect_rows(queries.approx_busiest_accounts(spark, site))
    }
    for exact in run_duckdb_sql(site, counts_sql):
        if row := estimates.pop(tuple(exact.values())[:3], None):
            assert (
                row["month_entries"] == exact["total"]
                and exact["n"] >= 0.005 * exact["total"]
            )
            assert abs(row["estimated_entries"] - exact["n"]) <= 0.005 * exact["total"]
        else:
            assert exact["n"] < 0.01 * exact["total"]
    assert not estimates
