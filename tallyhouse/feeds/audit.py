"""Data quality checks for feed data that the sync would skip or apply incorrectly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.feeds.fields import get_known_field_names
from tallyhouse.feeds.records import (
    IS_BALANCE,
    IS_PAYMENT,
    IS_VALID,
    STAGING_COLUMNS,
    normalize_json_records,
)
from tallyhouse.feeds.upserts import StagingBatch
from tallyhouse.functions.json_values import FIELD_JSON_TYPES, with_json_object
from tallyhouse.functions.measures import as_money_total
from tallyhouse.functions.sql_text import literals
from tallyhouse.operators.merge import Upsert, first_per_key
from tallyhouse.payments.entries import FINAL_STATUSES
from tallyhouse.schema import FEEDS, LEDGER
from tallyhouse.sources.store import Tables

_JSON_TYPES = ("text", "number", "null", "other")


def validate_records(records: DataFrame) -> DataFrame:
    """Return one staging row per `seq`. Rejected rows include a `reject_reason` and the raw `record`."""
    reason_expr = f"CASE WHEN user_id IS NULL THEN 'bad_id' WHEN NOT {IS_VALID} THEN 'bad_time' END"
    validated_df = normalize_json_records(records, *STAGING_COLUMNS).selectExpr(
        "seq",
        "feed",
        *STAGING_COLUMNS,
        f"{reason_expr} AS reject_reason",
        "IF(reject_reason IS NULL, NULL, record) AS record",
    )
    return validated_df.dropDuplicates(["seq"])


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Count records by JSON type for each feed and field name, and flag whether a sync reads the field."""
    fields_df = (
        with_json_object(records, "record")
        .selectExpr("seq", "feed", "fetched_at", f"{FIELD_JSON_TYPES} AS kinds")
        .dropDuplicates(["seq"])
        .selectExpr("feed", "fetched_at", "explode(kinds) AS (field, kind)")
    )
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN field IN {literals(get_known_field_names(feed))}"
        for feed in FEEDS
    )
    return fields_df.groupBy("feed", "field").agg(
        expr("count(*) AS records"),
        *(
            expr(f"count_if(kind = '{json_type}') AS as_{json_type}")
            for json_type in _JSON_TYPES
        ),
        expr("min(fetched_at) AS first_seen"),
        expr("max(fetched_at) AS last_seen"),
        expr(f"CASE feed {when_clauses} ELSE false END AS known"),
    )


def find_stale_wallets(records: DataFrame) -> DataFrame:
    """Find users whose last-arriving wallet record is stale: its `update_time` is null or older than another's."""
    balances_df = normalize_json_records(
        records.filter("feed = 'wallet'"), "user_id", "amount", "update_time"
    )
    comparison_df = (
        balances_df.filter(IS_BALANCE)
        .groupBy("user_id")
        .agg(
            expr("max(struct(seq, update_time, amount)) AS applied"),
            expr("max(struct(update_time, seq, amount)) AS newest"),
        )
    )
    flatten_exprs = (
        f"{struct_name}.{column} AS {struct_name}_{suffix}"
        for struct_name in ("applied", "newest")
        for column, suffix in (
            ("seq", "seq"),
            ("update_time", "time"),
            ("amount", "balance"),
        )
    )
    return comparison_df.filter(
        "applied.update_time IS DISTINCT FROM newest.update_time"
    ).selectExpr(
        "user_id",
        *flatten_exprs,
        f"{as_money_total('applied.amount - newest.amount')} AS difference",
    )


def find_ledger_corrections(tables: Tables, records: DataFrame) -> DataFrame:
    """Find stored ledger entries whose amount or status would be overwritten by syncing the records.

    `was_finished` flags entries that were already completed, failed or rejected. `is_stale` flags
    entries whose incoming `update_time` is older than the stored one, or would replace it with null.
    """
    update_columns = ("amount", "status", "update_time")
    staging_df = normalize_json_records(
        records, "user_id", "create_time", *update_columns
    )
    batch = StagingBatch.of(
        staging_df.filter(IS_PAYMENT).select("seq", *LEDGER.key, *update_columns)
    )
    incoming_df = Upsert(LEDGER, last=update_columns).fold(batch.rows).alias("incoming")
    return (
        tables.read(LEDGER, batch.days)
        .alias("stored")
        .join(incoming_df, list(LEDGER.key))
        .filter(
            "stored.amount <> incoming.amount OR stored.status IS DISTINCT FROM incoming.status"
        )
        .selectExpr(
            *LEDGER.key,
            "stored.amount AS stored_amount",
            "incoming.amount AS new_amount",
            "stored.status AS stored_status",
            "incoming.status AS new_status",
            f"coalesce(stored.status IN {FINAL_STATUSES}, false) AS was_finished",
            "coalesce(incoming.update_time < stored.update_time, stored.update_time IS NOT NULL) AS is_stale",
        )
    )


def find_payment_key_collisions(records: DataFrame) -> DataFrame:
    """Find ledger keys shared by distinct payments, and the amount a sync loses by merging them.

    The feeds have no payment ID. A key that reappears in a later fetch is the same payment, but records
    with one key and different contents in a single fetch are separate `payments` made in the same second.
    Exact duplicates may be one payment listed twice, so they are counted separately as `repeats` and
    excluded from the lost amount. For each key, the latest fetch with a collision or duplicate is reported.
    """
    fetch_columns = ("fetched_at", "package_id", "query_day")
    payments_df = normalize_json_records(
        records, "user_id", "create_time", "amount"
    ).filter(IS_PAYMENT)
    collisions_df = (
        payments_df.selectExpr(
            "seq", *fetch_columns, *LEDGER.key, "amount", "md5(record) AS content"
        )
        .groupBy(*LEDGER.key, *fetch_columns, "content", "amount")
        .agg(expr("max(seq) AS last_seq"), expr("count(DISTINCT seq) AS listings"))
        .groupBy(*LEDGER.key, *fetch_columns)
        .agg(
            expr("count(*) AS payments"),
            expr("sum(listings - 1) AS repeats"),
            expr("max_by(amount, last_seq) AS kept_amount"),
            expr(
                f"{as_money_total('sum(amount) - max_by(amount, last_seq)')} AS lost_amount"
            ),
        )
        .filter("payments + repeats > 1")
    )
    return first_per_key(
        collisions_df, LEDGER.key, *(f"{name} DESC" for name in fetch_columns)
    )
