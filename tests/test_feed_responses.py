import json
from dataclasses import replace
from datetime import date, datetime
from itertools import groupby

import pytest

from tallyhouse.feeds import queries
from tallyhouse.feeds.fields import REGULAR_PROFILE
from tallyhouse.feeds.sync import (
    STATUS_LINES,
    SYNC_LOG,
    AllFeedsFailedError,
    backfill,
    sync_replacing,
    sync_responses,
    synced_rows,
)
from tallyhouse.schema import FEEDS, LANDED_FILES, LEDGER
from tallyhouse.sources.chunks import FolderReceiver
from tallyhouse.sources.store import Tables
from tests.support.feed_model import SyncedTablesModel, read_fields, read_response
from tests.support.inputs import make_ledger_entry, make_landed_file
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_values,
    write_tables,
)
from tests.support.values import parse_json
from tests.support.workbooks import workbook


@pytest.fixture(scope="module")
def odd_site(tmp_path_factory) -> str:
    """Synthetic responses with wrong content types, corrupt content or irregular layouts."""
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 250000)
    deposits = workbook(
        [
            "UserId",
            "user_id",
            "RechargeAmount",
            "amount",
            "createTime",
            "createTime",
            "username",
            "state",
            None,
        ],
        [1, None, None, 7, timestamp, "2020-01-01", timestamp, 0, "under no header"],
        [0, 2, 0, 7, "2024-03-10 02:30:00.9", None, 555.0, "N/A"],
        [None, 3, 5, None, timestamp],
        [4, None, True, 7, 45000],
        [],
    )
    wallet = workbook(
        ["userId", "balance", "phone", "update_time"],
        [1, 50, "555", timestamp],
        [5, "x"],
    )
    json_body = b'{"rows": 1, "list": [{"UserId": 6, "a": 1, "a": 1.5e0, "A": "0", "b": null, "c": {}}, 5], "result": []}'
    files = [
        make_landed_file(
            1,
            "deposits",
            deposits,
            content_type="application/json",
            query_day="2024-02-02",
        ),
        make_landed_file(2, "wallet", b"\r\n" + wallet, run_id=1),
        make_landed_file(3, "wallet", wallet, run_id=1, fetched_at="2024-01-01"),
        make_landed_file(4, "wallet", json_body),
        make_landed_file(
            5, "wallet", json_body, content_type="application/octet-stream"
        ),
        make_landed_file(
            6,
            "wallet",
            b"\xff | Error \xe2\x82" + "é".encode() * 300,
            status_code=502,
            run_id=5,
        ),
        make_landed_file(7, "withdrawals", None, status_code=504, run_id=5),
        make_landed_file(8, "wallet", None, content_type="a spreadsheet"),
        make_landed_file(9, "wallet", wallet[:-30]),
        make_landed_file(10, "deposits", workbook()),
        make_landed_file(
            11,
            "deposits",
            workbook(["UserId", "createTime", "amount"], [1, timestamp, 99]),
        ),
        *(
            make_landed_file(12 + n, "withdrawals", content)
            for n, content in enumerate(
                [
                    None,
                    b"1",
                    b"12",
                    b"null",
                    b"[]x",
                    b'["\xff"]',
                    b"x PK\x05\x06",
                    b'{"data":[],"rows":[1]}',
                ]
            )
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        landed_files=files,
        users=[{"user_id": 1, "username": "stored", "city": "kept"}],
        wallet_details=[
            {"user_id": 1, "balance": 1, "total_deposits": 9, "total_withdrawals": 9}
        ],
        ledger_entries=[
            make_ledger_entry(1, "deposits", "2024-03-10 02:30:00", 1, channel="kept")
        ],
    )


@pytest.fixture(params=["sample", "odd_site"])
def site(request) -> str:
    return request.getfixturevalue(request.param)


def load_responses(folder: str) -> list[dict]:
    """Return the feed files in arrival order, each with its parsed `route` and `records`."""
    files = sorted(read_rows(folder, LANDED_FILES), key=lambda file: file["file_id"])
    return [
        file | dict(zip(("route", "records"), read_response(file)))
        for file in files
        if file["feed"] in FEEDS
    ]


def is_zip(file: dict) -> bool:
    return (file["content"] or b"").startswith(b"PK")


def plain_workbook_records(file: dict) -> list[dict]:
    return (file["records"] or []) if file["package_id"] == 10 and is_zip(file) else []


def count(file: dict) -> int | None:
    return None if file["records"] is None else len(file["records"])


def test_backfill_matches_day_by_day_reference(spark, site):
    model = SyncedTablesModel(site)
    for file in sorted(
        load_responses(site),
        key=lambda file: (file["query_day"], FEEDS.index(file["feed"])),
    ):
        ignored_fields = {"user_id", "create_time", "update_time"}
        ignored_fields |= (
            {"Withdraw Payment Channels"} if file["feed"] == "deposits" else set()
        )
        for record in plain_workbook_records(file):
            model.see_user(record)
            model.book(file["feed"], read_fields(record, file["feed"], ignored_fields))
    assert_same_rows(queries.feed_backfill(spark, site), model.listed())


def test_single_day_backfill_is_idempotent_and_skips_other_days(spark, odd_site):
    tables = Tables.working_copy(spark, odd_site)
    day = date(2024, 2, 1)
    for _ in range(2):
        tables = backfill(tables, tables.read(LANDED_FILES), day, day)
        assert collect_values(tables.read(LEDGER), "amount", "channel") == [
            (99, "kept")
        ]


def test_replace_sync_matches_row_by_row_reference(spark, site, tmp_path):
    model, valid_count = SyncedTablesModel(site), 0
    for file in load_responses(site):
        ignored_fields = {
            "user_id",
            "phone",
            "create_time",
            "update_time",
            "rechargeAmount",
            "state",
        }
        ignored_fields.add(
            "Withdraw Payment Channels" if file["feed"] == "deposits" else "amount"
        )
        for record in plain_workbook_records(file):
            valid_count += model.book(
                file["feed"],
                read_fields(record, file["feed"], ignored_fields, False),
                replace=True,
            )
    assert_same_rows(
        queries.feed_sync_replace(spark, site, str(tmp_path)),
        model.listed(with_users=False),
    )

    chunks = [
        json.loads(file.read_text())
        for file in (tmp_path / "delivered").rglob("*.json")
    ]
    assert sum(map(len, chunks)) == valid_count and max(map(len, chunks)) <= 200
    assert (
        Tables.open(spark, str(tmp_path))
        .read(SYNC_LOG)
        .selectExpr("sum(synced)")
        .first()[0]
        == valid_count
    )


def test_rows_of_a_rejected_chunk_are_not_applied(spark, tmp_path):
    export = workbook(
        ["UserId", "balance"], *([n, -1 if n == 250 else n] for n in range(1, 451))
    )
    tables = Tables.open(
        spark,
        write_tables(
            tmp_path / "site", landed_files=[make_landed_file(1, "wallet", export)]
        ),
    )
    receiver = FolderReceiver(
        str(tmp_path / "received"), lambda wallet: wallet["balance"] < 0
    )
    synced = sync_replacing(tables, tables.read(LANDED_FILES), receiver)
    assert sorted(collect_values(synced_rows(synced), "user_id")) == [
        *range(1, 201),
        *range(401, 451),
    ]
    assert collect_values(synced.read(SYNC_LOG), "synced") == [250]


def test_replace_sync_logs_errors_and_raises_when_all_responses_fail(spark, tmp_path):
    files = [
        make_landed_file(1, "wallet", b"[]"),
        make_landed_file(2, "deposits", b"busy", status_code=429),
    ]
    with pytest.raises(AllFeedsFailedError):
        queries.feed_sync_replace(
            spark,
            write_tables(tmp_path / "site", landed_files=files),
            str(tmp_path / "out"),
        )
    errors = collect_values(
        Tables.open(spark, str(tmp_path / "out")).read(SYNC_LOG), "error"
    )
    assert sorted(errors) == ["HTTP 429: busy", "Not Excel (2 bytes)"]


def latest_files_by_run(folder: str) -> dict[int, dict[str, dict]]:
    """Return the latest file for each feed, keyed by run ID and then by feed."""
    files_by_run = {}
    for file in load_responses(folder):
        files_by_run.setdefault(file["run_id"], {})[file["feed"]] = file
    return files_by_run


def last_sync(files: dict[str, dict]) -> datetime:
    return max(file["fetched_at"] for file in files.values())


def test_sync_status_lines(spark, site):
    def format_status(file):
        if file["route"] == "http_error":
            return f"Error: {file['status_code']}: {(file['content'] or b'').decode(errors='replace')[:200]}"
        return (
            "Error: Excel parse error"
            if file["records"] is None
            else f"{count(file)} synced"
        )

    expected = [
        {
            "run_id": run_id,
            "last_sync": last_sync(files),
            "last_status": " | ".join(
                f"{feed}: {format_status(files[feed])}"
                for feed in FEEDS
                if feed in files
            ),
            "failed_feeds": sum(file["records"] is None for file in files.values()),
            "all_failed": all(file["records"] is None for file in files.values()),
        }
        for run_id, files in latest_files_by_run(site).items()
    ]
    assert_same_rows(queries.sync_status(spark, site), expected)


def test_workbook_sync_status_lines(spark, site, tmp_path):
    def format_status(file, profile):
        content = file["content"] or b""
        is_backfill = profile == "backfill"
        if file["status_code"] != 200:
            return f"Error: HTTP {file['status_code']}: {content.decode(errors='replace')[: 200 + 100 * is_backfill]}"
        if not is_zip(file):
            reason = (
                "Response was not an Excel file"
                if is_backfill
                else f"Not Excel ({len(content)} bytes)"
            )
            return f"Error: {reason}"
        if file["records"] is None:
            return "Error: Excel parse error"
        rows = (
            read_fields(record, file["feed"], {"user_id", "create_time"})
            for record in file["records"]
        )
        return f"{sum(bool(row['user_id'] and row.get('create_time', True)) for row in rows)} synced"

    expected = [
        {
            "run_id": run_id,
            "profile": profile,
            "last_sync": (
                last_sync(files)
                if profile == "backfill"
                else datetime(*last_sync(files).timetuple()[:3])
            ),
            "last_status": " | ".join(
                f"{feed}: {format_status(files[feed], profile)}"
                for feed in FEEDS
                if feed in files
            ),
            "run_failed": profile == "replace"
            and all(
                format_status(f, profile).startswith("Error") for f in files.values()
            ),
        }
        for run_id, files in latest_files_by_run(site).items()
        for profile in ("backfill", "replace")
    ]
    assert_same_rows(queries.workbook_sync_status(spark, site), expected)

    tables = Tables.working_copy(spark, site)
    files_df = tables.read(LANDED_FILES).selectExpr(
        "* EXCEPT (package_id)", "10 AS package_id"
    )
    synced = sync_replacing(
        backfill(tables, files_df), files_df, FolderReceiver(str(tmp_path))
    )
    assert_same_rows(synced.read(STATUS_LINES).drop("version"), expected)


def test_feed_health(spark, site):
    def get_health(file):
        if file is None:
            return {"state": "missing"}
        return {
            "state": "error" if count(file) is None else "ok",
            "records": count(file),
        }

    files_by_run = latest_files_by_run(site)
    latest_run_id = max(
        files_by_run, key=lambda run_id: (last_sync(files_by_run[run_id]), run_id)
    )
    expected = [
        {
            "run_id": run_id,
            "feed": feed,
            "last_sync": last_sync(files),
            "is_latest": run_id == latest_run_id,
        }
        | get_health(files.get(feed))
        for run_id, files in files_by_run.items()
        for feed in FEEDS
    ]
    assert_same_rows(queries.feed_health(spark, site), expected)


def test_feed_outages(spark, site, as_if_large):
    expected = []
    sorted_files = sorted(
        load_responses(site), key=lambda file: (file["package_id"], file["feed"])
    )
    for (package_id, feed), files in groupby(
        sorted_files, lambda file: (file["package_id"], file["feed"])
    ):
        outage = None
        for file in files:
            if file["records"] is None and not outage:
                outage = {
                    "first_file_id": file["file_id"],
                    "started_at": file["fetched_at"],
                    "failed_files": 1,
                }
                outage |= {"package_id": package_id, "feed": feed}
                expected.append(outage)
            elif file["records"] is None:
                outage["failed_files"] += 1
            elif outage:
                outage["recovered_at"], outage = file["fetched_at"], None
    assert_same_rows(queries.feed_outages(spark, site), expected)


def test_coverage_identifies_days_that_need_a_backfill(spark, tmp_path):
    fetches = [
        ("01", "01 23:40", b"[1]", 200),
        ("01", "02 00:00", b"[1]", 200),
        ("02", "02 23:40", b"[1]", 200),
        ("02", "03 00:00", None, 500),
        ("05", "06 00:00", b"[1, 2]", 200),
        ("06", "07 00:00", b"PK", 200),
        ("07", "08 00:00", b'[{"cut": "of', 200),
        ("08", "09 00:00", b"<html>Please log in</html>", 200),
    ]
    files = [
        make_landed_file(
            n,
            "wallet",
            content,
            query_day=f"2024-02-{day}",
            fetched_at=f"2024-02-{time}",
            status_code=code,
        )
        for n, (day, time, content, code) in enumerate(fetches)
    ]
    files.append(
        make_landed_file(
            99, "deposits", b"[]", query_day="2024-02-06", fetched_at="2024-02-07"
        )
    )
    site = write_tables(
        tmp_path,
        landed_files=files,
        paged_files=[file | {"page_size": 3} for file in files],
    )
    coverage_df = queries.feed_coverage(spark, site, page_size=2).orderBy("feed", "day")
    deposit_states = ["complete", "unfetched", "unfetched"]
    wallet_states = [
        "complete",
        "partial",
        "unfetched",
        "unfetched",
        "truncated",
        "failed",
        "failed",
        "failed",
    ]
    assert collect_values(coverage_df, "state") == deposit_states + wallet_states
    paged_df = queries.paged_feed_coverage(spark, site, as_of=date(2024, 2, 5)).orderBy(
        "day"
    )
    assert collect_values(paged_df, "state") == [*wallet_states[:4], "complete"]


def test_sync_preserves_numeric_zero_when_configured(spark, tmp_path):
    content = b'[{"UserId": 1, "createTime": "2024-02-01", "status": 0, "RechargeAmount": 0, "amount": 7}]'
    tables = Tables.open(
        spark,
        write_tables(tmp_path, landed_files=[make_landed_file(1, "deposits", content)]),
    )
    synced = sync_responses(
        tables,
        tables.read(LANDED_FILES),
        profile=replace(REGULAR_PROFILE, keeps_zero=True),
    )
    assert collect_values(synced.read(LEDGER), "status", "amount") == [("0", 0)]
