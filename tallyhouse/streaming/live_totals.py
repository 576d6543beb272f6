"""Streaming job that incrementally updates the dashboard's summary totals without rewriting the tables.

The base tables are aggregated once. Each later batch applies only its deltas: for every key whose
latest record is in the batch, the new value minus the previous one. A batch reads only the
affected partitions and joins only on its own keys.
"""

from pyspark.sql import DataFrame

from tallyhouse.dashboard.panels import summary
from tallyhouse.feeds.records import normalize_json_records
from tallyhouse.feeds.upserts import StagingBatch, balances
from tallyhouse.operators.merge import Upsert
from tallyhouse.plans.parallelism import (
    broadcast_if_small,
    run_concurrently,
    spread,
    union_all,
)
from tallyhouse.plans.staging import staged, stage_with_metrics
from tallyhouse.schema import LEDGER, MONEY_TOTAL, USER_ID, USERS, WALLETS, Field, Table
from tallyhouse.sources.parts import id_range_start
from tallyhouse.sources.store import UserIdRanges, Tables
from tallyhouse.streaming.runner import Stream

LIVE_TOTALS = Table(
    "live_totals",
    (),
    (
        Field("total_users", "bigint"),
        Field("active_users", "bigint"),
        Field("total_deposits", MONEY_TOTAL),
        Field("total_withdrawals", MONEY_TOTAL),
        Field("total_recharges", "bigint"),
        Field("total_balance", MONEY_TOTAL),
    ),
    optional=True,
)

# Stream state: the latest streamed value for each key, which overrides the base tables.
_AMOUNT = LEDGER.field("amount")
_PAYMENTS = Upsert(
    Table(
        "live_payments",
        LEDGER.key,
        (*map(LEDGER.field, LEDGER.key), _AMOUNT),
        optional=True,
    ),
    last=("amount",),
).in_any_order()
_BALANCES = Upsert(
    Table("live_balances", ("user_id",), (USER_ID, _AMOUNT), optional=True),
    last=("amount",),
).in_any_order()
_NEW_USERS = Table("live_new_users", ("user_id",), (USER_ID,), optional=True)


def current_totals(tables: Tables) -> DataFrame:
    """Return the single row of totals last written by the stream, falling back to the base tables."""
    if tables.has(LIVE_TOTALS):
        return tables.read(LIVE_TOTALS)
    return summary(tables).select(*LIVE_TOTALS.columns)


def update_totals(tables: Tables, records: DataFrame) -> Tables:
    """Apply the records and publish the totals. A correction replaces a value instead of adding to it."""
    snapshot, pin_notes = tables.pinned(LIVE_TOTALS.name)
    amounts = normalize_json_records(
        spread(records, "seq"), "user_id", "create_time", "amount"
    )
    batch = StagingBatch.of(amounts.select("seq", *LEDGER.key, "amount"))

    def upsert_overrides(job: tuple[Upsert, DataFrame, DataFrame]) -> DataFrame:
        upsert, overrides, updates = job
        return staged(
            upsert.apply(
                overrides,
                updates,
                "stored.amount AS streamed",
                "batch._present AS is_touched",
            )
        )

    payment_overrides, balance_overrides = run_concurrently(
        tables.spark,
        upsert_overrides,
        [
            (_PAYMENTS, tables.read(_PAYMENTS.table, batch.days), batch.payments),
            (
                _BALANCES,
                tables.read(_BALANCES.table, ranges=batch.wallet_ranges),
                balances(batch.rows),
            ),
        ],
    )
    payment_deltas = _compute_deltas(
        payment_overrides, snapshot.read(LEDGER, batch.days), LEDGER.key, batch.size
    )
    wallets = snapshot.read(WALLETS, ranges=batch.wallet_ranges).withColumnRenamed(
        "balance", "amount"
    )
    balance_deltas = _compute_deltas(
        balance_overrides, wallets, WALLETS.key, batch.size
    )

    batch_users = batch.rows.filter("user_id IS NOT NULL").select("user_id").distinct()
    previously_added = tables.read(_NEW_USERS, ranges=batch.user_ranges)
    known_users = (
        snapshot.read(USERS, ranges=batch.user_ranges)
        .select("user_id")
        .union(previously_added)
    )
    known_users = known_users.join(
        broadcast_if_small(batch_users, batch.size), "user_id", "left_semi"
    )
    new_users, metrics = stage_with_metrics(
        batch_users.join(known_users, "user_id", "left_anti"),
        ranges=f"collect_set({id_range_start()})",
    )
    added_users = tables.read(_NEW_USERS, ranges=metrics["ranges"]).union(new_users)

    contributions = [
        current_totals(tables),
        new_users.selectExpr("1 AS total_users", "1 AS active_users"),
        balance_deltas.selectExpr("change AS total_balance"),
        payment_deltas.selectExpr(
            "IF(feed = 'deposits', change, 0) AS total_deposits",
            "IF(feed = 'withdrawals', change, 0) AS total_withdrawals",
            "IF(feed = 'deposits' AND is_first, 1, 0) AS total_recharges",
        ),
    ]
    sum_exprs = (
        f"CAST(sum({f.name}) AS {f.type}) AS {f.name}" for f in LIVE_TOTALS.fields
    )
    return tables.publish(
        overwrite={LIVE_TOTALS: union_all(contributions).selectExpr(*sum_exprs)},
        overwrite_days={_PAYMENTS.table: payment_overrides} if batch.days else {},
        overwrite_ranges={
            _BALANCES.table: UserIdRanges(batch.wallet_ranges, balance_overrides),
            _NEW_USERS: UserIdRanges(metrics["ranges"], added_users),
        },
        notes=pin_notes,
    )


def _compute_deltas(
    overrides: DataFrame, base: DataFrame, key: tuple[str, ...], max_keys: int
) -> DataFrame:
    """Return the delta (`change`) and new-key flag (`is_first`) for each of the batch's keys (at most `max_keys`)."""
    affected = overrides.filter("is_touched")
    matched_base = base.join(
        broadcast_if_small(affected.select(*key), max_keys), list(key), "left_semi"
    )
    return affected.join(
        matched_base.selectExpr(*key, "amount AS kept"), list(key), "left"
    ).selectExpr(
        *key,
        "amount - coalesce(streamed, kept, 0) AS change",
        "coalesce(streamed, kept) IS NULL AS is_first",
    )


TOTALS_STREAM = Stream("totals", update_totals)
