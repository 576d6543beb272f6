"""Reconciliation of recorded lifetime totals against the ledger and wallets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.measures import as_money_total, money_sum
from tallyhouse.payments.entries import COMPLETED_DEPOSIT, COMPLETED_WITHDRAWAL
from tallyhouse.plans.parallelism import union_all
from tallyhouse.schema import FINANCIALS, LEDGER, USERS, WALLETS
from tallyhouse.sources.store import Tables

_GAPS = {
    "deposit_gap": "total_deposits - ledger_deposits",
    "withdrawal_gap": "total_withdrawals - ledger_withdrawals",
    "balance_gap": "balance - wallet_balance",
}


def reconcile(tables: Tables) -> DataFrame:
    """Return three discrepancies and a verdict for each user ID in any of the four tables.

    The verdict is 'mismatch', 'incomplete' or 'match'. Aggregating the union of the tables replaces
    three full outer joins with a single shuffle.
    """
    financial_cols = ("total_deposits", "total_withdrawals", "balance")
    combined = union_all(
        [
            tables.read(LEDGER).select("user_id", "feed", "status", "amount"),
            tables.read(USERS).selectExpr("user_id", "true AS known"),
            tables.read(FINANCIALS).select("user_id", *financial_cols),
            tables.read(WALLETS).selectExpr("user_id", "balance AS wallet_balance"),
        ]
    )
    accounts = combined.groupBy("user_id").agg(
        expr("count(known) > 0 AS known_user"),
        expr(f"{money_sum('amount', where=COMPLETED_DEPOSIT)} AS ledger_deposits"),
        expr(
            f"{money_sum('amount', where=COMPLETED_WITHDRAWAL)} AS ledger_withdrawals"
        ),
        *(
            expr(f"max({name}) AS {name}")
            for name in (*financial_cols, "wallet_balance")
        ),
    )
    return accounts.selectExpr(
        "user_id",
        "known_user",
        "ledger_deposits",
        "ledger_withdrawals",
        *(
            f"{as_money_total(difference)} AS {gap}"
            for gap, difference in _GAPS.items()
        ),
        f"""CASE
            WHEN {" OR ".join(f"{gap} <> 0" for gap in _GAPS)} THEN 'mismatch'
            WHEN {" OR ".join(f"{gap} IS NULL" for gap in _GAPS)} THEN 'incomplete'
            ELSE 'match'
        END AS verdict""",
    )
