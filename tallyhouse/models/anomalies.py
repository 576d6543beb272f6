"""Payment anomaly detection for fraud and player-protection checks.

The full ledger is bucketed into periods, and every period in which an account has payments is scored.
Each signal is a z-score against either the account's own earlier periods or its peer group, which is
defined by acquisition channel and account age. Reduced activity is never suspicious, so signals are
clipped at 0.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.measures import days_between, money_sum
from tallyhouse.functions.sql_text import literal
from tallyhouse.models.classifier import log_scale
from tallyhouse.operators.merge import first_per_key
from tallyhouse.operators.ordering import row_number, running
from tallyhouse.payments.entries import UNSUCCESSFUL
from tallyhouse.plans.parallelism import prepare_skew_join_lookup
from tallyhouse.plans.staging import staged

PERIOD_DAYS = 30

# Smoothing priors: an account's history has little weight until it exceeds this many deposits and days.
_PRIOR_DEPOSITS = 3
_PRIOR_DAYS = 7
# Overdispersion factor: payments are bursty, so counts have about this multiple of the Poisson variance.
_BURSTINESS = 4
# Floor on the spread, so that small differences in a homogeneous peer group don't give extreme z-scores.
_MIN_SPREAD = 0.25
_SHARED_IDENTIFIER_WEIGHT = 1.25

# Metrics compared against the peer group.
_PEER_MEASURES = {
    "volume": log_scale("deposited"),
    "cash_out": log_scale("withdrawn / greatest(deposited + earlier_deposited, 1)"),
    "failures": "ln((failed + 0.5) / (payments - failed + 3))",
    "night_play": "ln((at_night + 0.5) / (payments - at_night + 3))",
}

# A deposit's `size` is the logarithm of its amount.
_EARLIER_SIZE = "try_divide(earlier_sizes, earlier_sized)"
_SIZE_VARIANCE = f"""(earlier_squares - earlier_sizes * {_EARLIER_SIZE} + {_PRIOR_DEPOSITS})
    / (earlier_sized + {_PRIOR_DEPOSITS})"""
SIGNALS = {
    "larger_deposits": f"""(try_divide(sizes, sized) - {_EARLIER_SIZE})
        / sqrt({_SIZE_VARIANCE} * (try_divide(1, sized) + try_divide(1, earlier_sized)))""",
    "faster_pace": f"IF(earlier_payments > 0, 2 * (sqrt(payments) - sqrt(expected)) / sqrt({_BURSTINESS}), 0)",
    **{
        f"{name}_vs_peers": f"({name} - {name}_usual) / greatest({name}_spread, {_MIN_SPREAD})"
        for name in _PEER_MEASURES
    },
}


def rank_anomalies(
    ledger: DataFrame,
    profiles: DataFrame,
    as_of: datetime,
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Rank accounts with payments before `as_of` by the `score` of their most anomalous period.

    Each row holds that period's end, its signals and the strongest signal as `reason`. The score is
    the L2 norm of the signals, increased by 25% if the account shares a phone or device with
    another. Ties between periods go to the latest one.
    """
    if period_days < 1:
        raise ValueError("a period has at least one day")
    account_age = days_between("signed_up", "period_end")
    periods = staged(
        _aggregate_periods(ledger, as_of, period_days)
        .join(profiles, "user_id", "left")
        .selectExpr(
            "*",
            f"struct(reg_channel, {account_age} > {period_days} AS is_established) AS peers",
            "coalesce(shares_phone OR shares_device, false) AS is_linked",
            *(f"{sql} AS {name}" for name, sql in _PEER_MEASURES.items()),
        )
    )
    # Use percentiles because outliers would inflate a standard deviation and mask each other.
    peer_stats = periods.groupBy("peers").agg(
        *(
            expr(f"percentile_approx({name}, array(0.5, 0.977)) AS {name}")
            for name in _PEER_MEASURES
        )
    )
    peer_stats = peer_stats.selectExpr(
        "peers",
        *(f"{name}[0] AS {name}_usual" for name in _PEER_MEASURES),
        *(f"({name}[1] - {name}[0]) / 2 AS {name}_spread" for name in _PEER_MEASURES),
    )
    detail_cols = ("period_end", "payments", "deposited", "withdrawn", "is_linked")
    l2_norm = f"sqrt({' + '.join(f'{name} * {name}' for name in SIGNALS)})"
    reason_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in SIGNALS)
    scored = (
        periods.join(prepare_skew_join_lookup(peer_stats), "peers")
        .selectExpr(
            "user_id",
            *detail_cols,
            *(
                f"round(greatest({sql}, 0D), 4) AS {name}"
                for name, sql in SIGNALS.items()
            ),
        )
        .selectExpr(
            "user_id",
            f"round({l2_norm} * IF(is_linked, {_SHARED_IDENTIFIER_WEIGHT}, 1), 4) AS score",
            f"CASE greatest({', '.join(SIGNALS)}) WHEN 0 THEN NULL {reason_cases} END AS reason",
            *SIGNALS,
            *detail_cols,
        )
    )
    top_periods = first_per_key(scored, ["user_id"], "score DESC", "period_end DESC")
    return running(
        staged(top_periods), [], ["-score", "user_id"], position=row_number()
    ).select("position", *scored.columns)


def _aggregate_periods(
    ledger: DataFrame, as_of: datetime, period_days: int
) -> DataFrame:
    """Aggregate payments per account and period, adding cumulative totals over all earlier periods."""
    aggregates = {
        "payments": "count(*)",
        "deposited": money_sum("amount", "feed = 'deposits'"),
        "sized": "count(size)",
        "sizes": "sum(size)",
        "squares": "sum(size * size)",
    }
    # Each window partition has one row per period, regardless of the account's payment count.
    history_window = "OVER (PARTITION BY user_id ORDER BY periods_ago DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    days_before = f"max(oldest) {history_window} - {period_days} * (periods_ago + 1)"
    return (
        ledger.filter(f"create_time < {literal(as_of)}")
        .selectExpr(
            "*",
            f"{days_between('create_time', literal(as_of))} AS days_ago",
            f"int(ceil(days_ago / {period_days}) - 1) AS periods_ago",
            "IF(feed = 'deposits' AND amount > 0, ln(amount), NULL) AS size",
        )
        .groupBy("user_id", "periods_ago")
        .agg(
            *(expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
            expr(f"""{money_sum("amount", "feed = 'withdrawals'")} AS withdrawn"""),
            expr("max(days_ago) AS oldest"),
            expr(f"count_if({UNSUCCESSFUL}) AS failed"),
            expr("count_if(hour(create_time) < 6) AS at_night"),
        )
        .selectExpr(
            "*",
            f"{literal(as_of)} - make_dt_interval({period_days} * periods_ago) AS period_end",
            f"{days_before} AS days_before",
            *(
                f"coalesce(sum({name}) {history_window}, 0) AS earlier_{name}"
                for name in aggregates
            ),
        )
        .selectExpr(
            "*",
            f"(earlier_payments + 1) * {period_days} / (days_before + {_PRIOR_DAYS}) AS expected",
        )
    )
