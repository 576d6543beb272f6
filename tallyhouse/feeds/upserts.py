"""Upsert rules for merging staging rows into the users, ledger and wallet tables.

Conflicts are resolved as last-write-wins by arrival order, even if the incoming record is older or
contains nulls, because the upstream `update_time` is often missing or wrong.
`feeds.audit.find_stale_wallets` reports where this affects the result.

Synced rows also store sequence columns that track their values' positions in stream order and file
order, so late or replayed input is merged correctly. Any job that rewrites these rows must preserve
those columns by using `with_sequence_columns`.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.feeds.fields import FIELD_NAMES, USER_FIELDS
from tallyhouse.feeds.records import IS_BALANCE, IS_PAYMENT
from tallyhouse.operators.merge import Upsert
from tallyhouse.plans.staging import stage_with_metrics
from tallyhouse.schema import LEDGER, MONEY, USERS, WALLETS, Table
from tallyhouse.sources.parts import DAY_NUMBER, id_range_start, day_numbers_to_dates
from tallyhouse.sources.store import UserIdRanges, Tables

# Sort key for records across all files: file arrival, file name, then position within the file.
FILE_SEQ = "struct<arrival: bigint, name: string, record_no: bigint>"

_UPSERT_RULES = (
    Upsert(USERS, last=("update_time",), last_known=("username", "phone")),
    Upsert(
        LEDGER,
        first=("username", "phone", "channel"),
        last=("amount", "status", "update_time"),
    ),
    Upsert(WALLETS, first=("username", "phone"), last=("balance", "update_time")),
)
_STREAM_ORDER_RULES = [rule.in_any_order() for rule in _UPSERT_RULES]

# Rules for the users, ledger and wallet tables, using file order, stream order and in-batch order
# respectively. `UPSERTS` leaves the sequence columns unchanged.
FILE_UPSERTS = tuple(
    rule.in_any_order("file_", FILE_SEQ) for rule in _STREAM_ORDER_RULES
)
STREAM_UPSERTS = tuple(
    replace(rule, table=file_rule.table)
    for rule, file_rule in zip(_STREAM_ORDER_RULES, FILE_UPSERTS)
)
UPSERTS = tuple(
    replace(rule, table=file_rule.table)
    for rule, file_rule in zip(_UPSERT_RULES, FILE_UPSERTS)
)
UPSERT_USER, UPSERT_PAYMENT, UPSERT_WALLET = UPSERTS


def with_sequence_columns(table: Table) -> Table:
    """Return a synced table's definition with its sequence columns. Other tables are returned unchanged."""
    return next(
        (rule.table for rule in UPSERTS if rule.table.name == table.name), table
    )


REPLACE_UPSERTS = tuple(
    Upsert(with_sequence_columns(table), last=tuple(table.value_columns))
    for table in (LEDGER, WALLETS)
)


@dataclass(frozen=True)
class StagingBatch:
    """Staging rows ordered by `seq`, parsed once for all tables, and the partitions they affect.

    A payment's key includes its `create_time`, so only the ledger partitions in `days` are read and
    rewritten. The users and wallet tables are likewise pruned to the affected ID ranges.
    """

    rows: DataFrame
    size: int
    days: list[date]
    user_ranges: list[int]
    wallet_ranges: list[int]

    @classmethod
    def of(cls, rows: DataFrame) -> StagingBatch:
        user_id_column = (
            "account_user_id" if "account_user_id" in rows.columns else "user_id"
        )
        rows, metrics = stage_with_metrics(
            rows,
            size="count(*)",
            days=f"collect_set(IF({IS_PAYMENT}, {DAY_NUMBER}, NULL))",
            user_ranges=f"collect_set({id_range_start(user_id_column)})",
            wallet_ranges=f"collect_set(IF({IS_BALANCE}, {id_range_start()}, NULL))",
        )
        return cls(rows, **metrics | {"days": day_numbers_to_dates(metrics["days"])})

    @property
    def payments(self) -> DataFrame:
        return self.rows.filter(IS_PAYMENT)

    def applied(
        self, tables: Tables, rules: Iterable[Upsert]
    ) -> tuple[dict[Table, DataFrame], dict[Table, UserIdRanges]]:
        """Apply the upsert rules and return the updated day partitions and ID ranges, keyed by table."""
        updated_days, updated_ranges = {}, {}
        range_partitioned = {
            USERS.name: (sightings, self.user_ranges),
            WALLETS.name: (balances, self.wallet_ranges),
        }
        for rule in rules:
            table = rule.table
            if table.name in range_partitioned:
                get_records, id_ranges = range_partitioned[table.name]
                existing = tables.read(table, ranges=id_ranges)
                updated_ranges[table] = UserIdRanges(
                    id_ranges,
                    rule.apply_counted(existing, get_records(self.rows), self.size),
                )
            elif self.days:
                updated_days[table] = rule.apply(
                    tables.read(table, self.days), self.payments
                )
        return updated_days, updated_ranges


def balances(staging_rows: DataFrame) -> DataFrame:
    """Convert valid wallet records to wallet rows. Lifetime totals are 0 because the feed omits them."""
    totals = (
        f"CAST(0 AS {MONEY}) AS {name}"
        for name in ("total_deposits", "total_withdrawals")
    )
    return staging_rows.filter(IS_BALANCE).selectExpr("*", "amount AS balance", *totals)


def sightings(staging_rows: DataFrame) -> DataFrame:
    """Extract user fields from every record with a user ID, including records the ledger rejects."""
    fields = (f"account_{name} AS {name}" for name in FIELD_NAMES[USER_FIELDS])
    return staging_rows.selectExpr("seq", *fields).filter("user_id IS NOT NULL")
