"""Incrementally apply new and corrected payments to lifetime account metrics, which no sync updates.

The metrics come from old rosters and often disagree with the ledger, so they are not recomputed from
it. Each is adjusted by the delta in its account's completed payments. The ledger is published in the
same commit, so no delta can be double-counted or lost. Only the affected day partitions are read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.feeds.records import IS_BALANCE, STAGING_COLUMNS, normalize_json_records
from tallyhouse.feeds.upserts import STREAM_UPSERTS, StagingBatch
from tallyhouse.plans.parallelism import spread, union_all
from tallyhouse.plans.staging import staged, stage_with_metrics
from tallyhouse.schema import (
    DEPOSITS,
    FINANCIALS,
    LEDGER,
    MONEY_TOTAL,
    USER_ID,
    WITHDRAWALS,
    Field,
    Table,
)
from tallyhouse.sources.parts import id_range_start
from tallyhouse.sources.store import UserIdRanges, Tables

# Maps each metric to (delta column, delta type, source feed, SQL template for the value to sum).
_METRICS = {
    "total_deposits": ("deposit_change", MONEY_TOTAL, DEPOSITS, "{}amount"),
    "total_withdrawals": ("withdrawal_change", MONEY_TOTAL, WITHDRAWALS, "{}amount"),
    "recharge_count": ("recharge_change", "bigint", DEPOSITS, "1"),
}

# Each account's cumulative deltas and the `seq` that set its balance. A metric that overflows its
# column in user_financials is null there, and is stored here as `wide_<metric>` until it fits again.
ROLLED_FORWARD = Table(
    "rolled_forward",
    ("user_id",),
    (
        USER_ID,
        Field("balance_seq", "bigint"),
        *(
            Field(delta_column, data_type)
            for delta_column, data_type, *_ in _METRICS.values()
        ),
        *(
            Field(f"wide_{metric}", data_type)
            for metric, (_, data_type, *_) in _METRICS.items()
        ),
    ),
    optional=True,
)

_, _UPSERT_PAYMENT, _ = STREAM_UPSERTS


def roll_forward(tables: Tables, records: DataFrame) -> Tables:
    """Upsert payments into both ledgers and apply the resulting deltas to `user_financials`.

    Only entries with status '2' (completed) count, so a reversed payment is subtracted. Null metrics stay
    null, missing accounts are not inserted, and `balance` comes from the last wallet record. Records
    without a valid ID or timestamp are skipped. Batches may arrive out of order or be replayed. Use this
    instead of a ledger sync: a payment that is already in the ledger produces no delta.
    """
    batch = StagingBatch.of(
        normalize_json_records(spread(records, "seq"), *STAGING_COLUMNS).select(
            "seq", *LEDGER.columns
        )
    )
    stored_df = tables.read(_UPSERT_PAYMENT.table, batch.days)
    incoming_df = _UPSERT_PAYMENT.fold(batch.payments)
    ledger_df = staged(
        _UPSERT_PAYMENT.merge(
            stored_df,
            incoming_df,
            "stored.amount AS old_amount",
            "stored.status AS old_status",
        )
    )
    deltas_df, batch_metrics = stage_with_metrics(
        _compute_account_deltas(ledger_df, batch.rows.filter(IS_BALANCE)),
        ranges=f"collect_set({id_range_start()})",
    )
    ranges = batch_metrics["ranges"]
    accounts_df = staged(
        _apply_deltas(
            _read_financials_with_history(tables, ranges).join(
                deltas_df, "user_id", "left"
            )
        )
    )
    return tables.publish(
        overwrite_days={_UPSERT_PAYMENT.table: ledger_df},
        overwrite_ranges={
            FINANCIALS: UserIdRanges(ranges, accounts_df),
            ROLLED_FORWARD: UserIdRanges(ranges, accounts_df.filter("has_moved")),
        },
    )


def get_current_financials(tables: Tables) -> DataFrame:
    """Return each account's balance, lifetime metrics, and cumulative deposit and withdrawal deltas."""
    return _read_financials_with_history(tables).selectExpr(
        "user_id",
        "balance",
        *(f"coalesce({metric}, wide_{metric}) AS {metric}" for metric in _METRICS),
        *(
            f"coalesce({delta_column}, 0) AS {delta_column}"
            for delta_column in ("deposit_change", "withdrawal_change")
        ),
    )


def _read_financials_with_history(
    tables: Tables, ranges: list[int] | None = None
) -> DataFrame:
    return tables.read(FINANCIALS, ranges=ranges).join(
        tables.read(ROLLED_FORWARD, ranges=ranges), "user_id", "left"
    )


def _compute_account_deltas(ledger_df: DataFrame, balances_df: DataFrame) -> DataFrame:
    """Return the metric deltas (`gains`) and last balance for each affected account."""

    def build_delta_expr(feed: str, template: str) -> str:
        new_expr, old_expr = (
            f"IF(feed = '{feed}' AND {prefix}status = '2', {template.format(prefix)}, 0)"
            for prefix in ("", "old_")
        )
        return f"sum({new_expr} - {old_expr})"

    changed_df = ledger_df.filter(
        "NOT (amount <=> old_amount AND status <=> old_status)"
    )
    deltas_sql = ", ".join(
        f"{build_delta_expr(feed, template)} AS {metric}"
        for metric, (_, _, feed, template) in _METRICS.items()
    )
    return (
        union_all([changed_df, balances_df.select("user_id", "feed", "seq", "amount")])
        .groupBy("user_id")
        .agg(
            *map(
                expr,
                [
                    f"struct({deltas_sql}) AS gains",
                    "max_by(amount, seq) AS last_balance",
                    "max(seq) AS last_seq",
                ],
            )
        )
    )


def _apply_deltas(accounts_df: DataFrame) -> DataFrame:
    """Apply the deltas and return the updated rows for both `FINANCIALS` and `ROLLED_FORWARD`."""
    column_exprs = {
        "has_moved": "gains IS NOT NULL OR deposit_change IS NOT NULL",
        "balance": "IF(last_seq > balance_seq OR balance_seq IS NULL AND last_seq IS NOT NULL, last_balance, balance)",
        "balance_seq": "greatest(balance_seq, last_seq)",
    }
    for metric, (delta_column, data_type, *_) in _METRICS.items():
        wide_expr = f"CAST(coalesce({metric}, wide_{metric}) + coalesce(gains.{metric}, 0) AS {data_type})"
        column_exprs[metric] = downcast_expr = (
            f"try_cast({wide_expr} AS {FINANCIALS.field(metric).type})"
        )
        column_exprs[f"wide_{metric}"] = (
            f"IF({downcast_expr} IS NULL, {wide_expr}, NULL)"
        )
        column_exprs[delta_column] = (
            f"CAST(coalesce({delta_column}, 0) + coalesce(gains.{metric}, 0) AS {data_type})"
        )
    return accounts_df.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )
