"""Approximate ledger metrics from mergeable sketches. Each needs one scan and shuffles only sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.measures import day_of, month_of
from tallyhouse.payments.entries import COMPLETED
from tallyhouse.schema import MONEY

PAYER_WINDOWS = (1, 7, 30)
PERCENTILES = (50, 90, 99)
HEAVY_HITTER_SHARE = 0.01

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error below 0.1%, with 99% confidence.
_SKETCH_SIZE = 4_000
# Tracking this many accounts per heavy hitter keeps the count error within a seventh of the threshold.
_TRACKED_PER_HEAVY_HITTER = 20


def active_payers(ledger: DataFrame) -> DataFrame:
    """Estimate distinct payers over trailing 1-, 7- and 30-day windows for each day with entries."""
    daily_sketches = ledger.groupBy(expr(f"{day_of('create_time')} AS day")).agg(
        expr("count(*) AS entries"),
        expr(f"hll_sketch_agg(user_id, {_REGISTER_BITS}) AS payers"),
    )
    window_estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(IF(age < {n}, payers, NULL))) AS payers_{n}d"
        )
        for n in PAYER_WINDOWS
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(PAYER_WINDOWS) - 1})) AS age"
        )
        .groupBy(expr("date_add(day, age) AS date"))
        .agg(expr("max(IF(age = 0, entries, NULL)) AS entries"), *window_estimates)
        .filter("entries IS NOT NULL")
    )


def amount_percentiles(ledger: DataFrame) -> DataFrame:
    """Estimate percentiles of completed amounts per feed and payment route.

    The sketches store integer cents, so each percentile is an observed amount with no loss of precision.
    """
    route_sketches = (
        ledger.filter(COMPLETED)
        .groupBy("feed", "channel")
        .agg(
            expr("count(*) AS entries"),
            expr(
                f"kll_sketch_agg_bigint(CAST(amount * 100 AS bigint), {_SKETCH_SIZE}) AS cents"
            ),
        )
    )
    percentile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {percentile / 100}D) * 0.01 AS {MONEY}) AS p{percentile}"
        for percentile in PERCENTILES
    )
    return route_sketches.selectExpr("feed", "channel", "entries", *percentile_exprs)


def busiest_accounts(ledger: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Find heavy hitters per feed and month: all accounts with at least `share` of entries, none below half that."""
    # At most this many accounts can reach half the share.
    max_candidates = round(2 / share)
    top_k_expr = f"approx_top_k(user_id, {max_candidates}, {round(_TRACKED_PER_HEAVY_HITTER / share)})"
    return (
        ledger.groupBy("feed", expr(f"{month_of('create_time')} AS month"))
        .agg(expr("count(*) AS month_entries"), expr(f"{top_k_expr} AS accounts"))
        .selectExpr("*", "inline(accounts) AS (user_id, estimated_entries)")
        .filter(f"estimated_entries >= {0.75 * share} * month_entries")
        .select("feed", "month", "user_id", "month_entries", "estimated_entries")
    )
