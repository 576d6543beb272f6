import random
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.accounts.export import read_export
from tallyhouse.feeds.sync import SYNC_LOG, synced_rows
from tallyhouse.schema import ACCOUNT_REQUESTS, FEED_RECORDS, USERS, WALLETS
from tallyhouse.sources.store import Tables
from tallyhouse.streaming import queries
from tallyhouse.streaming.account_edits import build_edit_stream
from tallyhouse.streaming.live_totals import TOTALS_STREAM, current_totals
from tallyhouse.streaming.monitors import (
    CASHOUT_ALERTS,
    CASHOUT_STREAM,
    WINDOW_STREAM,
    payment_windows,
)
from tallyhouse.streaming.runner import Stream
from tallyhouse.streaming.table_sync import SYNC_STREAM
from tallyhouse.streaming.withdrawal_history import HISTORY_STREAM, WITHDRAWAL_HISTORY
from tests.support.account_model import AccountsModel
from tests.support.inputs import make_ledger_entry, record, make_request
from tests.support.tables import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
    read_rows,
    collect_values,
    write_tables,
)

STREAMS = {
    queries.continuous_sync: (SYNC_STREAM, synced_rows),
    queries.stream_summary: (TOTALS_STREAM, current_totals),
    queries.stream_payment_windows: (WINDOW_STREAM, payment_windows),
    queries.stream_quick_cashouts: (
        CASHOUT_STREAM,
        lambda tables: tables.read(CASHOUT_ALERTS),
    ),
    queries.stream_withdrawal_history: (
        HISTORY_STREAM,
        lambda tables: tables.read(WITHDRAWAL_HISTORY),
    ),
}


@pytest.mark.parametrize("query", STREAMS)
def test_matches_sql(spark, sample, query):
    assert_matches_sql(spark, query, sample)


def write_to_inbox(inbox: str, rows: list[dict], table=FEED_RECORDS) -> None:
    pq.write_to_dataset(make_arrow_table(table, rows), inbox)


def run_and_stop_before_commit(stream, tables: Tables, inbox: str) -> None:
    """Fail the stream after it publishes a micro-batch but before Spark commits that batch to the checkpoint."""

    def inject_failure(_):
        raise RuntimeError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replace(stream, afterwards=inject_failure).run_once(tables, inbox)


def make_out_of_order_batches() -> list[list[dict]]:
    """Build out-of-order batches with duplicates, spanning midnight. The previous day's records arrive last."""
    rng = random.Random(7)
    midnight = datetime(2024, 2, 2)
    on_time_records = []
    late_records = []
    for seq in range(400):
        created_at = midnight + timedelta(
            minutes=10 * rng.randrange(-4, 5), seconds=rng.choice([0, 0, 0, 1])
        )
        fields = {
            "UserId": rng.choice([1, 1, 2, 3, 0]),
            "createTime": str(created_at),
            "updateTime": rng.choice([None, str(created_at)]),
            "username": rng.choice([None, f"name {seq}"]),
            "status": rng.choice([None, 0, 2, 2, 3]),
            "amount": seq,
            "balance": seq,
        }
        feed = rng.choice(["deposits", "withdrawals", "wallet"])
        (late_records if created_at < midnight else on_time_records).append(
            record(seq, feed, fields)
        )
    rng.shuffle(on_time_records)
    return [
        on_time_records[:120] + on_time_records[:9],
        on_time_records[100:],
        late_records,
    ]


@pytest.mark.parametrize("query", STREAMS)
def test_matches_sql_with_out_of_order_batches_duplicates_and_restart(
    spark, tmp_path, query, as_if_large
):
    stream, read_result = STREAMS[query]
    site = write_tables(
        tmp_path / "site",
        feed_records=sum(make_out_of_order_batches(), []),
        users=[
            {"user_id": 1, "user_status": 1, "username": "stored"},
            {"user_id": 9, "user_status": 0},
        ],
        wallet_details=[
            {
                "user_id": user_id,
                "balance": 7,
                "total_deposits": 0,
                "total_withdrawals": 0,
            }
            for user_id in (1, 9)
        ],
        ledger_entries=[
            make_ledger_entry(user_id, "deposits", "2024-02-02", 5, username="stored")
            for user_id in (1, 9)
        ],
    )
    tables = Tables.open(spark, site)
    inbox = str(tmp_path / "inbox")
    first_batch, *remaining_batches = make_out_of_order_batches()
    write_to_inbox(inbox, first_batch)
    run_and_stop_before_commit(stream, tables, inbox)
    for batch in remaining_batches:
        write_to_inbox(inbox, batch)
        tables = stream.run_once(tables, inbox)
    assert tables.version == len(make_out_of_order_batches())
    assert_same_rows(read_result(tables), run_reference_sql(query, site))


def test_periodic_sync_inserts_users_and_wallets_with_defaults_and_writes_sync_log(
    spark, tmp_path
):
    tables = Tables.create(spark, str(tmp_path / "site"))
    inbox = str(tmp_path / "inbox")
    write_to_inbox(
        inbox,
        [record(1, "wallet", {"UserId": 4, "balance": 3}), record(2, "wallet", None)],
    )
    streaming_query = SYNC_STREAM.start(tables, inbox, every="1 second")
    streaming_query.processAllAvailable()
    streaming_query.stop()
    synced = Tables.open(spark, tables.location)
    assert collect_values(
        synced.read(USERS), "user_id", "user_status", "is_test", "create_time"
    ) == [(4, 0, 0, None)]
    assert collect_values(
        synced.read(WALLETS), "balance", "total_deposits", "total_withdrawals"
    ) == [(3, 0, 0)]
    assert collect_values(synced.read(SYNC_LOG), "feed", "synced") == [("wallet", 2)]


def test_batch_is_retried_on_write_conflict(spark, tmp_path):
    def publish_with_one_conflict(tables, _):
        if "other" not in tables.notes:
            Tables.open(spark, tables.location).publish(notes={"other": True})
        return tables.publish(notes={"own": True})

    write_to_inbox(str(tmp_path / "inbox"), [record(1, "wallet", None)])
    tables = Stream("test", publish_with_one_conflict).run_once(
        Tables.open(spark, str(tmp_path)), str(tmp_path / "inbox")
    )
    assert tables.notes["other"] and tables.notes["own"]


def test_refresh_export_applies_requests_in_order(spark, sample):
    model = AccountsModel(sample)
    for row in sorted(
        read_rows(sample, ACCOUNT_REQUESTS), key=lambda row: row["request_id"]
    ):
        model.answer(row)
    assert_same_rows(queries.refresh_export(spark, sample), list(model.view().values()))


def test_restart_applies_requests_exactly_once_and_completes_pending_export(
    spark, tmp_path
):
    tables = Tables.create(spark, str(tmp_path / "site"))
    export_dir = str(tmp_path / "export")
    inbox = str(tmp_path / "inbox")
    write_to_inbox(
        inbox, [make_request(1, "create", body={"username": "once"})], ACCOUNT_REQUESTS
    )
    run_and_stop_before_commit(build_edit_stream(export_dir), tables, inbox)

    write_to_inbox(inbox, [make_request(2, "delete", 404)], ACCOUNT_REQUESTS)
    build_edit_stream(export_dir).run_once(tables, inbox)
    exported = Tables.open(spark, export_dir)
    assert collect_values(read_export(exported), "user_id", "username") == [
        (100_001, "once")
    ]
    assert exported.version == 1
