"""Compact the raw feed log, which repeats each payment on every refetch, to the records a sync needs.

An upsert takes some columns from a key's first record and the rest from its last, and takes a user's name
and phone from the last non-null values. No other record affects any table. The required records are
found by aggregating a narrow projection, so skewed user keys are partially aggregated before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.feeds.landing import land_records
from tallyhouse.feeds.records import IS_VALID, normalize_json_records
from tallyhouse.plans.parallelism import prepare_skew_join_lookup, spread
from tallyhouse.plans.staging import staged
from tallyhouse.schema import FEED_RECORDS, Field
from tallyhouse.sources.store import TableFolders, Tables

KEPT = "kept_records"
SET_ASIDE = "records_without_id"
REPORT = "compaction_report"

_FLAGS = ("is_first", "is_last", "sets_user")
FLAGGED_RECORDS = FEED_RECORDS.with_fields(*(Field(flag, "boolean") for flag in _FLAGS))


def compact_log(records: DataFrame, output: str | None = None) -> Tables:
    """Publish to `output` the records a sync needs to rebuild the same tables as from the full log.

    `KEPT` is a landing directory partitioned by feed, package and day. Its flags show why a record was
    retained: `is_first` or `is_last` for a payment or wallet, or `sets_user`. `SET_ASIDE` quarantines
    records without a valid user ID. `REPORT` counts the records read, retained and quarantined per feed.
    Duplicates of a `seq` count once. The source log is not modified, and compaction is idempotent.
    """
    results = Tables.results(records.sparkSession, output)
    keys_df = staged(
        normalize_json_records(
            spread(records, "seq"),
            "user_id",
            "create_time",
            "account_username",
            "account_phone",
        )
        .selectExpr(
            "seq",
            "feed",
            "user_id",
            "create_time",
            *map(_seq_if_not_null, ("username", "phone")),
        )
        .distinct()
    )
    flagged_df = staged(
        keys_df.select("seq", "feed", "user_id").join(
            _flag_required_records(keys_df), "seq", "left"
        )
    )
    is_retained = "is_first IS NOT NULL"
    is_quarantined = "user_id IS NULL"
    retained_path = results.new_folder(KEPT)
    land_records(
        staged(
            records.join(
                prepare_skew_join_lookup(
                    flagged_df.filter(is_retained).select("seq", *_FLAGS)
                ),
                "seq",
            )
        ),
        retained_path,
    )

    quarantined_df = records.join(
        prepare_skew_join_lookup(flagged_df.filter(is_quarantined).select("seq")), "seq"
    ).dropDuplicates(["seq"])
    count_exprs = [
        "count(*) AS read",
        f"count_if({is_retained}) AS kept",
        f"count_if({is_quarantined}) AS set_aside",
    ]
    return results.publish(
        {
            SET_ASIDE: quarantined_df,
            REPORT: flagged_df.groupBy("feed").agg(*map(expr, count_exprs)),
        },
        filled={KEPT: TableFolders([retained_path], ddl=FLAGGED_RECORDS.ddl)},
    )


def _seq_if_not_null(field: str) -> str:
    return f"IF(account_{field} IS NULL, NULL, seq) AS {field}_seq"


def _flag_required_records(keys_df: DataFrame) -> DataFrame:
    """Return all three retention flags for each `seq` that has at least one set."""

    def build_reasons_expr(*reasons: tuple[str, str]) -> str:
        return f"array({', '.join(f"struct({seq} AS seq, '{flag}' AS flag)" for seq, flag in reasons)}) AS reasons"

    row_reasons = build_reasons_expr(("min(seq)", "is_first"), ("max(seq)", "is_last"))
    user_reasons = build_reasons_expr(
        *((f"max({seq})", "sets_user") for seq in ("seq", "username_seq", "phone_seq"))
    )
    # Wallet records have no `create_time`, so they form a single group per user.
    rows_df = (
        keys_df.filter(IS_VALID)
        .groupBy("feed", "user_id", "create_time")
        .agg(expr(row_reasons))
    )
    users_df = (
        keys_df.filter("user_id IS NOT NULL").groupBy("user_id").agg(expr(user_reasons))
    )
    reasons_df = (
        rows_df.selectExpr("inline(reasons)")
        .union(users_df.selectExpr("inline(reasons)"))
        .filter("seq IS NOT NULL")
    )
    return reasons_df.groupBy("seq").agg(
        *(expr(f"bool_or(flag = '{flag}') AS {flag}") for flag in _FLAGS)
    )
