"""Streaming jobs that monitor the payments in the feed records.

Each job partitions its state by the day of `create_time`. A batch upserts its records into their
partitions, however late they arrive, and recomputes results only for the affected days.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.feeds.records import IS_PAYMENT, normalize_json_records
from tallyhouse.feeds.upserts import StagingBatch
from tallyhouse.functions.measures import (
    as_money_total,
    day_of,
    epoch_seconds,
    money_sum,
)
from tallyhouse.functions.sql_text import literals
from tallyhouse.operators.merge import Upsert
from tallyhouse.payments.entries import COMPLETED, UNSUCCESSFUL
from tallyhouse.plans.parallelism import spread, union_all
from tallyhouse.plans.staging import staged
from tallyhouse.schema import (
    DEPOSITS,
    LEDGER,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    TIME,
    USER_ID,
    WITHDRAWALS,
    Field,
    Table,
)
from tallyhouse.sources.parts import on_days
from tallyhouse.sources.store import Tables
from tallyhouse.streaming.runner import Stream

WINDOW_MINUTES = 20
CASHOUT_MINUTES = 30

_CREATE_TIME = LEDGER.field("create_time")

PAYMENT_WINDOWS = Table(
    "payment_windows",
    ("feed", "create_time"),
    (
        Field("feed", TEXT),
        _CREATE_TIME,
        Field("payments", "bigint"),
        Field("amount", MONEY_TOTAL),
        Field("completed_amount", MONEY_TOTAL),
        Field("unsuccessful", "bigint"),
    ),
    optional=True,
)

CASHOUT_ALERTS = Table(
    "cashout_alerts",
    ("user_id", "create_time"),
    (
        USER_ID,
        _CREATE_TIME,
        Field("amount", MONEY),
        Field("deposit_count", "bigint"),
        Field("deposit_amount", MONEY_TOTAL),
        Field("last_deposit_time", TIME),
    ),
    optional=True,
)


def _build_payment_upsert(name: str, *columns: str) -> Upsert:
    """Build an upsert that deduplicates payments, taking `columns` from the record with the highest seq."""
    fields = tuple(map(LEDGER.field, (*LEDGER.key, *columns)))
    return Upsert(
        Table(name, LEDGER.key, fields, optional=True), last=columns
    ).in_any_order()


_WINDOW_PAYMENTS = _build_payment_upsert("windowed_payments", "amount", "status")
_CASHOUT_PAYMENTS = _build_payment_upsert("watched_payments", "amount")


def update_windows(tables: Tables, records: DataFrame) -> Tables:
    """Update volume and failures per feed and 20-minute tumbling window; `create_time` is the window start."""
    payments, _ = _merge_affected_days(_WINDOW_PAYMENTS, tables, records)
    offset_seconds = f"pmod({epoch_seconds('create_time')}, {WINDOW_MINUTES * 60})"
    window_start = expr(
        f"create_time - {offset_seconds} * INTERVAL 1 SECOND AS create_time"
    )
    windows = payments.groupBy("feed", window_start).agg(
        expr("count(*) AS payments"),
        expr(f"{money_sum('amount')} AS amount"),
        expr(f"{money_sum('amount', where=COMPLETED)} AS completed_amount"),
        expr(f"count_if({UNSUCCESSFUL}) AS unsuccessful"),
    )
    return tables.publish(
        overwrite_days={_WINDOW_PAYMENTS.table: payments, PAYMENT_WINDOWS: windows}
    )


def payment_windows(tables: Tables) -> DataFrame:
    """Return the current metrics for every window that contains a payment."""
    return tables.read(PAYMENT_WINDOWS).withColumnRenamed("create_time", "window_start")


def update_cashout_alerts(tables: Tables, records: DataFrame) -> Tables:
    """Update the alerts for withdrawals made within 30 minutes of a deposit to the same account."""
    payments, days = _merge_affected_days(_CASHOUT_PAYMENTS, tables, records)
    # A deposit just before midnight affects the next day's withdrawals.
    affected_days = {*days, *_shift_days(days, 1)}
    adjacent_days = (affected_days | _shift_days(affected_days, -1)) - set(days)
    alerts = find_quick_cashouts(
        union_all([payments, tables.read(_CASHOUT_PAYMENTS.table, adjacent_days)])
    )
    return tables.publish(
        overwrite_days={
            _CASHOUT_PAYMENTS.table: payments,
            CASHOUT_ALERTS: alerts.filter(on_days(affected_days)),
        }
    )


def find_quick_cashouts(payments: DataFrame) -> DataFrame:
    """Return withdrawals whose account had deposits in the preceding 30 minutes, with the deposit totals.

    To avoid a range join, each deposit is added to a running total at its event time and subtracted
    30 minutes later. Totals are partitioned by account and day, which bounds partition size by the
    seconds in a day. A deposit that expires on the next day is also added to that day's partition.
    """
    expires_at = f"create_time + INTERVAL {CASHOUT_MINUTES} MINUTES"
    event_day = day_of("create_time")
    expiry_day = day_of(expires_at)

    def build_event(day: str, time: str, delta: int) -> str:
        return f"struct({day} AS day, {time} AS at, {delta} AS step)"

    deposit_event = build_event(event_day, "create_time", 1)
    expiry_event = build_event(expiry_day, expires_at, -1)
    events = f"""inline(CASE
        WHEN feed = 'withdrawals' THEN array({build_event(event_day, "create_time", 0)})
        WHEN {event_day} = {expiry_day} THEN array({deposit_event}, {expiry_event})
        ELSE array({deposit_event}, {build_event(expiry_day, "create_time", 1)}, {expiry_event})
    END)"""
    running_window = "OVER (PARTITION BY user_id, day ORDER BY at, step DESC ROWS UNBOUNDED PRECEDING)"
    return (
        payments.selectExpr("user_id", "amount", events)
        .selectExpr(
            "*",
            "at AS create_time",
            f"sum(step) {running_window} AS deposit_count",
            f"{as_money_total(f'sum(step * amount) {running_window}')} AS deposit_amount",
            f"max(IF(step = 1, at, NULL)) {running_window} AS last_deposit_time",
        )
        .filter("step = 0 AND deposit_count > 0")
        .select(*CASHOUT_ALERTS.columns)
    )


def build_payment_batch(
    records: DataFrame, feeds: Iterable[str], *columns: str
) -> StagingBatch:
    """Build a staging batch of the valid payments from `feeds`, with their key and the given `columns`."""
    records = spread(records.filter(f"feed IN {literals(feeds)}"), "seq")
    payments = normalize_json_records(
        records, "user_id", "create_time", *columns
    ).filter(IS_PAYMENT)
    return StagingBatch.of(payments.select("seq", "fetched_at", *LEDGER.key, *columns))


def _merge_affected_days(
    upsert: Upsert, tables: Tables, records: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Upsert the records and return all payments on the affected days, along with those days."""
    batch = build_payment_batch(records, (DEPOSITS, WITHDRAWALS), *upsert.last)
    return (
        staged(upsert.apply(tables.read(upsert.table, batch.days), batch.payments)),
        batch.days,
    )


def _shift_days(days: Iterable[date], offset: int) -> set[date]:
    boundary_date = date.max if offset > 0 else date.min
    return {day + timedelta(days=offset) for day in days if day != boundary_date}


WINDOW_STREAM = Stream("windows", update_windows)
CASHOUT_STREAM = Stream("cashouts", update_cashout_alerts)
