import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.schema import USERS
from tallyhouse.sources.store import Tables
from tests.support.inputs import make_landed_file, record, make_request
from tests.support.tables import collect_values, write_tables
from tests.support.workbooks import read_sheet_values, workbook


def run(*args) -> int:
    return main([str(arg) for arg in args])


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_end_to_end_from_init_to_export(spark, tmp_path, capsys):
    site = tmp_path / "site"
    partition_path = "package_id=10/query_day=2024-02-01"
    write_file(tmp_path / "rosters/a.xlsx", workbook(["id"], [1], [2]))
    write_file(
        tmp_path / f"fetched/feed=wallet/{partition_path}/1.xlsx",
        workbook(["UserId", "balance"], [3, 7.5]),
    )
    deposit = {"UserId": 1, "amount": 20, "createTime": "2024-02-01"}
    write_file(
        tmp_path / f"fetched/feed=deposits/{partition_path}/2.json",
        json.dumps({"data": [deposit]}).encode(),
    )
    input_dir = write_tables(
        tmp_path / "inputs", account_requests=[make_request(1, "delete", 2)]
    )

    assert run("init", site) == 0
    assert run("import-rosters", site, tmp_path / "rosters") == 0
    assert run("sync", site, tmp_path / "fetched", "--raw") == 0
    assert run("status", site, "--save", tmp_path / "status") == 0
    assert pq.read_table(tmp_path / "status")["synced"].to_pylist() == [1, 1]
    assert run("apply-requests", site, f"{input_dir}/account_requests.parquet") == 0
    assert run("query", "summary", site, "--save", tmp_path / "summary") == 0
    (totals,) = pq.read_table(tmp_path / "summary").to_pylist()
    assert (
        totals["total_users"],
        totals["total_deposits"],
        totals["total_balance"],
    ) == (2, 20, 7.5)

    assert run("export", site, tmp_path / "export") == 0
    (export_path,) = Path(
        capsys.readouterr().out.splitlines()[-1].removeprefix("file:")
    ).iterdir()
    assert [row[0] for row in read_sheet_values(export_path.read_bytes())] == [
        "user_id",
        1,
        3,
    ]


def test_search_show_and_referrals_commands(spark, tmp_path):
    def run_and_read_output(*command) -> list[dict]:
        assert run(*command, "--save", tmp_path / command[0]) == 0
        return pq.read_table(tmp_path / command[0]).to_pylist()

    site = write_tables(
        tmp_path / "site",
        users=[
            {"user_id": n, "username": f"Mira{n}", "city": "Oak" if n < 5 else "Elm"}
            for n in range(1, 7)
        ],
        user_financials=[{"user_id": n, "total_deposits": 10 * n} for n in range(1, 7)],
        user_agents=[
            {"user_id": 6, "inviter_user_id": 4},
            {"user_id": 5, "inviter_user_id": 3},
        ],
    )
    search_args = [
        "--search",
        "m_RA",
        "--city",
        "Oak",
        "--min-deposit",
        "10.01",
        "--page",
        2,
        "--page-size",
        2,
    ]
    assert [
        (row["user_id"], row["total"])
        for row in run_and_read_output("search", site, *search_args)
    ] == [(4, 3)]
    assert [
        (row["username"], row["total_deposits"])
        for row in run_and_read_output("show", site, 4)
    ] == [("Mira4", 40)]
    assert [row["user_id"] for row in run_and_read_output("referrals", site, 4)] == [6]
    for invalid_args in (["--page", 0], ["--page-size", 201]):
        with pytest.raises(SystemExit):
            run("search", site, *invalid_args)


def test_replay_stops_at_until_timestamp(spark, tmp_path):
    requests = [
        make_request(2, "create", body={"username": "next"}),
        make_request(3, "delete", 7),
    ]
    site = write_tables(
        tmp_path,
        landed_files=[make_landed_file(1, "wallet", b'[{"UserId": 7}]')],
        account_requests=requests,
    )
    input_paths = (f"{site}/landed_files.parquet", f"{site}/account_requests.parquet")
    assert run("replay", site, *input_paths, "--until", "2024-02-01 00:02") == 0
    assert sorted(collect_values(Tables.open(spark, site).read(USERS), "user_id")) == [
        7,
        8,
    ]


def test_land_and_scan_day_commands(spark, tmp_path, capsys):
    records = [record(1, "wallet", "first"), record(2, "wallet", "second")]
    input_dir = write_tables(tmp_path / "inputs", feed_records=records)
    assert run("land", f"{input_dir}/feed_records.parquet", tmp_path / "landing") == 0
    assert (
        run("scan-day", tmp_path / "landing", "wallet", "2024-02-01", "--max-rows", 1)
        == 0
    )
    stdout = capsys.readouterr().out
    assert "first" in stdout and "second" not in stdout


def test_read_workbooks_and_read_json_commands(spark, tmp_path):
    # The two corrupt files are synthetic test data.
    files = {
        "a.xlsx": workbook(["id"], [7]),
        "b.xlsx": b"PK",
        "c.json": b'{"rows": [{"id": 8}]}',
        "d.json": b"[{",
    }
    for name, content in files.items():
        write_file(tmp_path / "files" / name, content)
    assert run("read-workbooks", tmp_path / "files", tmp_path / "cells") == 0
    assert run("read-json", tmp_path / "files", "--save", tmp_path / "fields") == 0

    published = Tables.open(spark, str(tmp_path / "cells"))
    assert collect_values(published.result("cells"), "header", "number_value") == [
        ("id", 7)
    ]
    assert [
        Path(file).name
        for file in collect_values(published.result("unreadable_files"), "file_id")
    ] == ["b.xlsx"]
    assert pq.read_table(tmp_path / "fields")["number_value"].to_pylist() == [8]


def test_sync_exits_with_1_when_all_feeds_fail(spark, tmp_path, capsys):
    site = write_tables(
        tmp_path / "site",
        landed_files=[make_landed_file(1, "wallet", None, status_code=500)],
    )
    assert (
        run(
            "sync-replacing",
            site,
            f"{site}/landed_files.parquet",
            tmp_path / "delivered",
        )
        == 1
    )
    assert run("status-lines", site) == 0
    assert "wallet: Error: HTTP 500: " in capsys.readouterr().out
