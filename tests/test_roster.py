import random
from collections import Counter
from datetime import datetime

import pytest

from tallyhouse.accounts.view import account_view
from tallyhouse.roster import queries
from tallyhouse.roster.loading import REJECTS, import_folder
from tallyhouse.schema import ACCOUNT_VIEW, LANDED_FILES, MONEY, ROSTER_ROWS, TEXT
from tallyhouse.sources.store import Tables
from tests.support import values
from tests.support.account_model import (
    ROSTER_POSITIONS,
    AccountsModel,
    parse_roster_account,
)
from tests.support.inputs import make_landed_file
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_values,
    write_tables,
)
from tests.support.workbooks import read_sheet_values, workbook


def make_sheet_row(**cells) -> list:
    by_position = {ROSTER_POSITIONS[name]: value for name, value in cells.items()}
    return [by_position.get(position) for position in range(max(by_position) + 1)]


@pytest.fixture(scope="module")
def odd_site(tmp_path_factory) -> str:
    """Create a site with edge cases: variable-length rows, duplicate and invalid IDs, and mixed cell formats."""
    rng = random.Random(9)
    ids = ["1", " 2.9", "0", "3", "9007199254740993", "-4", "1e30", "", "User Id"]
    cells = [
        None,
        " ",
        "N/A",
        " N/A",
        "NaT",
        "2.5",
        "-1e3",
        "99999",
        "é" * 600,
        "02/29/2024",
        "2024-03-10T02:30:00.5Z",
    ]
    rows = [
        [rng.choice(ids), *rng.choices(cells, k=rng.choice([0, 20, 55, 60]))]
        for _ in range(30)
    ] + [[]]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        roster_rows=[
            {"row_no": 7 * i, "cells": row} for i, row in enumerate([*rows, ["5"]])
        ],
        landed_files=[
            make_landed_file(2, "roster", workbook(*rows[:9])),
            make_landed_file(1, "roster", workbook(*rows), status_code=500),
        ],
        users=[{"user_id": 1}, {"user_id": 2, "username": "2.5", "user_status": 3}],
        user_financials=[{"user_id": 2, "balance": "2.50"}],
    )


@pytest.fixture(params=["sample", "odd_site"])
def site(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def roster(site) -> dict[int, dict]:
    """Return the parsed roster accounts keyed by row number, including those without an ID."""
    rows = sorted(read_rows(site, ROSTER_ROWS), key=lambda row: row["row_no"])
    return {
        row["row_no"]: parse_roster_account(dict(enumerate(row["cells"])))
        for row in rows
    }


def test_import_matches_reference_model(spark, site):
    model = AccountsModel(site)
    for file in sorted(read_rows(site, LANDED_FILES), key=lambda file: file["file_id"]):
        for cells in (
            (read_sheet_values(file["content"]) or [])[1:]
            if file["feed"] == "roster"
            else []
        ):
            model.load(parse_roster_account(cells))
    assert_same_rows(queries.roster_import(spark, site), list(model.view().values()))


def test_resumed_load_matches_full_load(spark, site, roster, tmp_path):
    model = AccountsModel(site)
    midpoint = 1 + max(roster) // 2
    expected = [
        {
            "target": target,
            "user_id": account["user_id"],
            "row_no": row_no,
            "run": 1 if row_no < midpoint else 2,
        }
        for row_no, account in roster.items()
        for target in model.load(account)
    ]
    assert_same_rows(queries.roster_import_resume(spark, site, str(tmp_path)), expected)
    assert_same_rows(
        account_view(Tables.open(spark, str(tmp_path))), list(model.view().values())
    )


def test_import_folder_loads_in_filename_order_and_is_idempotent(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 250000)
    first_workbook = workbook(
        ["any header"],
        make_sheet_row(user_id=1, username="from roster", balance=5),
        make_sheet_row(
            user_id=0,
            username=timestamp,
            phone=555.0,
            birth_date=timestamp,
            balance=timestamp,
        ),
        make_sheet_row(user_id="User Id", username="stray header"),
    )
    # The corrupt file (c.xlsx) is synthetic.
    files = {
        "a.xlsx": first_workbook,
        "b.xlsx": workbook([], make_sheet_row(user_id="0.9", username="later")),
        "c.xlsx": b"PK",
    }
    (tmp_path / "rosters").mkdir()
    for name, content in files.items():
        (tmp_path / "rosters" / name).write_bytes(content)

    tables = Tables.open(
        spark,
        write_tables(
            tmp_path / "site", users=[{"user_id": 1, "username": "from feed"}]
        ),
    )
    for _ in range(2):
        tables = import_folder(tables, str(tmp_path / "rosters"))
    assert sorted(
        collect_values(
            account_view(tables),
            "user_id",
            "username",
            "phone",
            "birth_date",
            "balance",
        )
    ) == [
        (0, "2024-03-10 02:30:00", "555", timestamp, 0),
        (1, "from feed", None, None, 5),
    ]
    rejects_df = (
        tables.read(REJECTS)
        .filter("run = 1")
        .selectExpr("right(source, 6) AS file", "row_no", "reason")
    )
    rejected_rows = sorted(collect_values(rejects_df, *rejects_df.columns))
    assert rejected_rows == [
        ("a.xlsx", 2, "missing_id"),
        ("c.xlsx", None, "unreadable_file"),
    ]


def classify_cell(cell, field) -> str:
    if values.is_blank(cell) or not values.strip(cell):
        return "blank_cells"
    if field.type == TEXT:
        return "cut_cells" if len(values.strip(cell)) > field.limit else "good_cells"
    return (
        "unreadable_cells" if values.parse_field(cell, field) is None else "good_cells"
    )


def test_cell_quality_matches_reference_model(spark, site, tmp_path):
    for site_dir in (site, write_tables(tmp_path)):
        rows = [
            dict(enumerate(row["cells"])) for row in read_rows(site_dir, ROSTER_ROWS)
        ]
        expected = [
            {"position": position, "field": name}
            | dict.fromkeys(
                ["blank_cells", "unreadable_cells", "cut_cells", "good_cells"], 0
            )
            | Counter(
                classify_cell(cells.get(position), ACCOUNT_VIEW.field(name))
                for cells in rows
            )
            for name, position in ROSTER_POSITIONS.items()
        ]
        assert_same_rows(queries.roster_cell_quality(spark, site_dir), expected)


def format_value(value, field) -> str | None:
    if isinstance(value, datetime):
        return value.isoformat(" ", "microseconds")
    return (
        None if value is None else f"{value:.2f}" if field.type == MONEY else str(value)
    )


def test_drift_matches_reference_model(spark, site, roster):
    first_row_by_user = {
        account["user_id"]: account for account in reversed(roster.values())
    }
    expected = [
        {"user_id": user_id, "field": field.name}
        | {"stored_value": format_value(stored_row[field.name], field)}
        | {"roster_value": format_value(first_row_by_user[user_id][field.name], field)}
        for table, rows in AccountsModel(site).tables.items()
        for user_id, stored_row in rows.items()
        for field in table.fields
        if user_id in first_row_by_user
        and stored_row[field.name] != first_row_by_user[user_id][field.name]
    ]
    assert_same_rows(queries.roster_drift(spark, site), expected)
