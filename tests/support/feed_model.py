"""Record-by-record reference implementation of the feed syncs."""

from tallyhouse.schema import LEDGER, USERS, WALLETS
from tests.support import values
from tests.support.tables import read_rows
from tests.support.workbooks import read_sheet_values

_BLANK_CELL = object()

# Source field names are defined independently of the library so that an incorrect mapping there fails a test.
_COMMON_FIELD_NAMES = {
    "user_id": ["UserId", "userId", "user_id"],
    "phone": ["userPhone", "phone"],
    "update_time": ["updateTime", "update_time"],
}
_PAYMENT_FIELD_NAMES = _COMMON_FIELD_NAMES | {
    "create_time": ["createTime", "create_time"]
}
FIELD_NAMES = {
    "deposits": _PAYMENT_FIELD_NAMES
    | {
        "username": ["username", "nickName"],
        "amount": ["RechargeAmount", "amount", "rechargeAmount"],
        "status": ["status", "state"],
        "channel": ["channelName", "channel", "Withdraw Payment Channels"],
    },
    "withdrawals": _PAYMENT_FIELD_NAMES
    | {
        "username": ["username", "bankName"],
        "amount": ["WithDrawAmount", "withdrawAmount", "amount"],
        "status": [
            "0 Under review, 1 Payment processing, 2 Completed, 3 Rejected, 4 Failed",
            "status",
        ],
        "channel": ["Withdraw Payment Channels", "channel"],
    },
    "wallet": _COMMON_FIELD_NAMES
    | {"username": ["Game Name", "username"], "amount": ["changeAfter", "balance"]},
    "users": _COMMON_FIELD_NAMES
    | {"username": ["username", "nickName"], "phone": ["userPhone", "phone", "mobile"]},
}


def read_response(file: dict) -> tuple[str, list[dict] | None]:
    """Parse a landed file and return its route and records. The records are None on failure."""
    content = file["content"] or b""
    content_type = file["content_type"] or ""
    if file["status_code"] != 200:
        return "http_error", None
    if (
        content[:2] == b"PK"
        or "octet-stream" in content_type
        or "spreadsheet" in content_type
    ):
        return _workbook_records(content) or ("bad_workbook", None)
    if len(content) < 2:
        return "empty", []
    if (payload := values.parse_json(content)) is not values.InvalidJson:
        return "json", envelope(payload)[1]
    return _workbook_records(content) or ("empty", [])


def envelope(payload) -> tuple[str | None, list]:
    if isinstance(payload, list):
        return "array", payload
    for key in ("data", "rows", "list", "records", "result"):
        if isinstance(payload, dict) and isinstance(payload.get(key), list):
            return key, payload[key]
    return None, []


def _workbook_records(content: bytes):
    if (rows := read_sheet_values(content)) is None:
        return None
    header = sorted(rows[0].items(), reverse=True) if rows else []
    return "workbook", [
        {
            name: _BLANK_CELL if values.is_blank(row.get(i)) else row[i]
            for i, name in header
        }
        for row in rows[1:]
    ]


def read_fields(
    record, source: str, ignored_fields=(), whole_seconds: bool = True
) -> dict:
    """Parse a record into typed columns using the field mapping for `source`, a feed name or 'users'."""
    record = record if isinstance(record, dict) else {}
    row = {}
    for column, aliases in FIELD_NAMES[source].items():
        for name in (name for name in aliases if name not in ignored_fields):
            raw = (
                None
                if isinstance(record.get(name), bool | list | dict)
                else record.get(name)
            )
            if raw:
                break
        raw = None if raw is _BLANK_CELL else raw
        row[column] = values.parse_field(
            raw, LEDGER.field(column), whole_seconds, ("None", "nan", "NaT")
        )
    row["user_id"] = row["user_id"] or None
    return row if source == "users" else row | {"amount": row["amount"] or 0}


class SyncedTablesModel:
    """In-memory model of the users, ledger and wallets tables in a data directory."""

    def __init__(self, data_dir: str):
        self.users = {row["user_id"]: row for row in read_rows(data_dir, USERS)}
        self.wallets = {row["user_id"]: row for row in read_rows(data_dir, WALLETS)}
        self.ledger = {
            (row["feed"], row["user_id"], row["create_time"]): row
            for row in read_rows(data_dir, LEDGER)
        }

    def see_user(self, record) -> None:
        updates = read_fields(record, "users")
        if updates["user_id"]:
            user = self.users.setdefault(
                updates["user_id"], {"user_status": 0, "is_test": 0}
            )
            user.update(
                {
                    name: value
                    for name, value in updates.items()
                    if value or name == "update_time"
                }
            )

    def book(self, feed: str, row: dict, replace: bool = False) -> bool:
        """Upsert a row parsed by `read_fields` and return whether it had a valid key."""
        if feed == "wallet":
            row["balance"], row["total_deposits"], row["total_withdrawals"] = (
                row.pop("amount"),
                0,
                0,
            )
            table, key, update_columns = (
                self.wallets,
                row["user_id"],
                ("balance", "update_time"),
            )
        else:
            row["feed"] = feed
            key = (
                row["user_id"]
                and row["create_time"]
                and (feed, row["user_id"], row["create_time"])
            )
            table, update_columns = self.ledger, ("amount", "status", "update_time")
        if key:
            table.setdefault(key, row).update(
                row if replace else {name: row[name] for name in update_columns}
            )
        return bool(key)

    def listed(self, with_users: bool = True) -> list[dict]:
        rows = [row | {"target": row["feed"]} for row in self.ledger.values()]
        rows += [
            row | {"target": "wallet", "amount": row["balance"]}
            for row in self.wallets.values()
        ]
        rows += [row | {"target": "users"} for row in self.users.values() if with_users]
        return [
            {
                name: row.get(name)
                for name in ("target", *LEDGER.columns)
                if name != "feed"
            }
            for row in rows
        ]
