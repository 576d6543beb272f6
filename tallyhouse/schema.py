"""Table schemas: columns, types, string length limits, defaults and keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

TEXT = "string"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
TIME = "timestamp_ntz"

DEPOSITS = "deposits"
WITHDRAWALS = "withdrawals"
WALLET = "wallet"
# Feeds in the order a sync run fetches them.
FEEDS = (DEPOSITS, WITHDRAWALS, WALLET)


@dataclass(frozen=True)
class Field:
    """A column definition. `limit` is the maximum length in code points; `default` replaces a missing raw value."""

    name: str
    type: str
    limit: int | None = None
    default: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition with a primary key. An `optional` table reads as empty until it is first written."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    optional: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name not in self.key]

    @property
    def value_columns(self) -> list[str]:
        return [field.name for field in self.value_fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def with_fields(self, *extra_fields: Field) -> Table:
        return replace(self, fields=self.fields + extra_fields)


USER_ID = Field("user_id", "bigint")


def _user_keyed_table(name: str, *fields: Field) -> Table:
    return Table(name, ("user_id",), (USER_ID, *fields))


USERS = _user_keyed_table(
    "users",
    Field("username", TEXT, 100),
    Field("gender", "smallint"),
    Field("phone", TEXT, 20),
    Field("email", TEXT, 200),
    Field("birth_date", TIME),
    Field("city", TEXT, 100),
    Field("register_ip", TEXT, 50),
    Field("user_status", "smallint", default=0),
    Field("is_test", "smallint", default=0),
    Field("app_version", TEXT, 50),
    Field("reg_version", TEXT, 50),
    Field("reg_source", TEXT, 50),
    Field("reg_channel", TEXT, 100),
    Field("package_id", "int"),
    Field("mark", TEXT, 500),
    Field("tag", TEXT, 200),
    Field("create_time", TIME),
    Field("update_time", TIME),
)

FINANCIALS = _user_keyed_table(
    "user_financials",
    Field("balance", MONEY, default=0),
    Field("user_balance", MONEY, default=0),
    Field("total_deposits", MONEY, default=0),
    Field("total_withdrawals", MONEY, default=0),
    Field("frozen_amount", MONEY, default=0),
    Field("withdraw_limit", MONEY, default=0),
    Field("recharge_count", "int", default=0),
)

AGENTS = _user_keyed_table(
    "user_agents",
    Field("agent_status", "smallint"),
    Field("agent_user_id", "bigint"),
    Field("parent_user_id", "bigint"),
    Field("direct_parent", "bigint"),
    Field("agent_level1", "bigint"),
    Field("agent_level2", "bigint"),
    Field("agent_level3", "bigint"),
    Field("agent_level4", "bigint"),
    Field("agent_level", "smallint"),
    Field("inviter_user_id", "bigint"),
    Field("member_level", "smallint", default=0),
)

DEVICES = _user_keyed_table(
    "user_devices",
    Field("register_device", TEXT, 200),
    Field("login_device", TEXT, 200),
    Field("last_login_device", TEXT, 200),
    Field("device_id", TEXT, 200),
    Field("push_token", TEXT, 500),
    Field("last_active_time", TIME),
)

CHAT = _user_keyed_table(
    "user_im",
    Field("im_user_id", TEXT, 100),
    Field("im_user_status", TEXT, 10),
    Field("im_customer", TEXT, 100),
    Field("group_name", TEXT, 100),
    Field("adjust_adid", TEXT, 200),
)

FOLLOWUP = _user_keyed_table(
    "user_followup",
    Field("flow_up_time", TIME),
    Field("next_flow_up_time", TIME),
)

SATELLITES = (FINANCIALS, AGENTS, DEVICES, CHAT, FOLLOWUP)
ACCOUNT_TABLES = (USERS, *SATELLITES)

# Denormalized view of users with the columns of all five satellite tables.
ACCOUNT_VIEW = _user_keyed_table(
    "account_view", *(field for table in ACCOUNT_TABLES for field in table.value_fields)
)

# status: 0 under review, 1 processing, 2 completed, 3 rejected, 4 failed.
LEDGER = Table(
    "ledger_entries",
    ("feed", "user_id", "create_time"),
    (
        USER_ID,
        Field("feed", TEXT),
        Field("username", TEXT, 100),
        Field("phone", TEXT, 20),
        Field("amount", MONEY, default=0),
        Field("status", TEXT, 50),
        Field("channel", TEXT, 100),
        Field("create_time", TIME),
        Field("update_time", TIME),
    ),
)

WALLETS = _user_keyed_table(
    "wallet_details",
    Field("username", TEXT, 100),
    Field("phone", TEXT, 20),
    Field("balance", MONEY, default=0),
    Field("total_deposits", MONEY, default=0),
    Field("total_withdrawals", MONEY, default=0),
    Field("update_time", TIME),
)

STORED_TABLES = (*ACCOUNT_TABLES, LEDGER, WALLETS)

# One row per fetched response or uploaded roster; file_id gives the arrival order.
LANDED_FILES = Table(
    "landed_files",
    ("file_id",),
    (
        Field("file_id", "bigint"),
        Field("run_id", "bigint"),
        Field("feed", TEXT),
        Field("package_id", "int"),
        Field("query_day", "date"),
        Field("fetched_at", TIME),
        Field("status_code", "int"),
        Field("content_type", TEXT),
        Field("content", "binary"),
    ),
)

# Additional responses, each with the page size (maximum record count) of its request.
PAGED_FILES = replace(
    LANDED_FILES.with_fields(Field("page_size", "int")), name="paged_files"
)

# One JSON record per row; seq gives the arrival order. Duplicate deliveries are possible.
FEED_RECORDS = Table(
    "feed_records",
    ("seq",),
    (
        Field("seq", "bigint"),
        Field("feed", TEXT),
        Field("package_id", "int"),
        Field("query_day", "date"),
        Field("fetched_at", TIME),
        Field("record", TEXT),
    ),
)

ROSTER_ROWS = Table(
    "roster_rows",
    ("row_no",),
    (Field("row_no", "bigint"), Field("cells", "array<string>")),
)

# Staff edits; user_id identifies the account to update or delete, and body is JSON.
ACCOUNT_REQUESTS = Table(
    "account_requests",
    ("request_id",),
    (
        Field("request_id", "bigint"),
        Field("received_at", TIME),
        Field("operation", TEXT),
        USER_ID,
        Field("body", TEXT),
    ),
)
