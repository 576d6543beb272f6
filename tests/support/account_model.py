"""Row-by-row reference implementation of roster loads and staff requests."""

from tallyhouse.schema import ACCOUNT_TABLES, ACCOUNT_VIEW, MONEY, TEXT, TIME, USERS
from tests.support import values
from tests.support.tables import read_rows

ROSTER_POSITIONS = {
    name: position
    for start, names in {
        0: "user_id agent_status agent_user_id parent_user_id direct_parent agent_level1 agent_level2",
        7: "agent_level3 agent_level4 agent_level username gender phone email register_ip birth_date",
        16: "app_version register_device login_device reg_channel is_test inviter_user_id reg_source",
        23: "last_active_time last_login_device device_id user_status push_token member_level reg_version",
        31: "balance recharge_count",
        38: "user_balance total_deposits frozen_amount total_withdrawals withdraw_limit city mark",
        45: "flow_up_time next_flow_up_time tag im_user_id im_user_status group_name adjust_adid",
        52: "im_customer create_time update_time package_id",
    }.items()
    for position, name in enumerate(names.split(), start)
}


def parse_roster_account(cells: dict) -> dict:
    """Parse a roster row, given as cells keyed by column position, into a typed account."""
    account = {}
    for field in ACCOUNT_VIEW.fields:
        cell = cells.get(ROSTER_POSITIONS[field.name])
        value = None if values.is_blank(cell) else values.parse_field(cell, field)
        account[field.name] = field.default if value is None else value
    return account


def validate_request_body(request: dict) -> tuple[list[str], dict]:
    """Validate a create or update request body and return the invalid field names and the parsed account."""
    body = values.parse_json(request["body"])
    errors = set()
    account = {}
    if not isinstance(body, dict):
        return ["body"], {}
    for field in ACCOUNT_VIEW.fields:
        if field.name in ("create_time", "update_time"):
            continue
        raw = body.get(field.name)
        account[field.name] = _coerce_field(raw, field)
        if field.name not in body:
            account[field.name] = 0 if field.name == "gender" else field.default
        elif raw is not None and account[field.name] is None:
            errors.add(field.name)
    if request["operation"] == "create" and account["username"] is None:
        errors.add("username")
    return sorted(errors), account


def _coerce_field(raw, field):
    if field.type == TEXT:
        return raw if isinstance(raw, str) and len(raw) <= field.limit else None
    if field.type == TIME:
        return (
            values.time(raw)
            if isinstance(raw, str) and values.strip(raw)[4:5] == "-"
            else None
        )
    return (
        values.number(raw, MONEY)
        if field.type == MONEY
        else values.whole_number(raw, field.type)
    )


class AccountsModel:
    """In-memory model of the six account tables in a data directory, keyed by user ID."""

    def __init__(self, data_dir: str):
        self.tables = {
            table: {row["user_id"]: row for row in read_rows(data_dir, table)}
            for table in ACCOUNT_TABLES
        }
        self.ids_ever = set(self.tables[USERS])

    def load(self, account: dict) -> list[str]:
        """Insert the account into each table that does not contain it and return those tables' names."""
        target_tables = [
            table
            for table, rows in self.tables.items()
            if account["user_id"] not in (None, *rows)
        ]
        for table in target_tables:
            self.tables[table][account["user_id"]] = {
                name: account[name] for name in table.columns
            }
        return [table.name for table in target_tables]

    def answer(self, request: dict) -> tuple[int | None, str]:
        """Apply one request and return the resolved user ID and the outcome."""
        operation = request["operation"]
        user_id = request["user_id"]
        now = request["received_at"]
        errors, account = (
            ([], {}) if operation == "delete" else validate_request_body(request)
        )
        if errors or operation not in ("create", "update", "delete"):
            return None, "invalid"
        if operation == "create":
            user_id = account["user_id"] or max(self.ids_ever, default=100_000) + 1
            if user_id in self.tables[USERS]:
                return user_id, "duplicate"
            self.ids_ever.add(user_id)
            self.load(
                account | {"user_id": user_id, "create_time": now, "update_time": now}
            )
            return user_id, "created"
        if user_id not in self.tables[USERS]:
            return user_id, "not_found"
        account |= {"user_id": user_id, "update_time": now}
        for table, rows in self.tables.items():
            if operation == "delete":
                rows.pop(user_id, None)
            elif user_id in rows:
                rows[user_id].update(
                    {name: account[name] for name in table.columns if name in account}
                )
        return user_id, operation + "d"

    def view(self) -> dict[int, dict]:
        return {
            user_id: {
                name: value
                for rows in self.tables.values()
                for name, value in rows.get(user_id, {}).items()
            }
            for user_id in self.tables[USERS]
        }
