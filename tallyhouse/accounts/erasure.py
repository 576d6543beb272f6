"""Erase the PII (names, phones and remarks) of deleted accounts while preserving their financial data.

Deleting an account removes its own rows, but its PII remains in the ledger, wallets and raw feed records.
As with every job, superseded folders are left in place. The values are permanently erased only once
retention has removed those folders (`Tables.superseded_folders`) and the tables' original source files.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit

from tallyhouse.feeds.fields import FIELD_NAMES
from tallyhouse.feeds.records import (
    json_fields,
    normalize_records,
    normalize_json_records,
)
from tallyhouse.feeds.sync import synced_rows
from tallyhouse.feeds.upserts import with_sequence_columns
from tallyhouse.functions.exact_json import select_fields
from tallyhouse.functions.json_values import FIELD_TEXTS, with_json_object
from tallyhouse.plans.parallelism import prepare_skew_join_lookup, spread, union_all
from tallyhouse.plans.staging import stage_with_metrics
from tallyhouse.schema import (
    FEED_RECORDS,
    FEEDS,
    LEDGER,
    USER_ID,
    USERS,
    WALLET,
    WALLETS,
    Field,
    Table,
)
from tallyhouse.sources.parts import DAY_NUMBER, id_range_start, day_numbers_to_dates
from tallyhouse.sources.store import UserIdRanges, Tables

_PII_COLUMNS = ("username", "phone")
_ERASURE_TARGETS = (*FEEDS, "raw")

# Number of redacted rows in each target, per deleted user id.
ERASURE_RECEIPTS = Table(
    "erasure_receipts",
    ("user_id",),
    (USER_ID, *(Field(f"{target}_rows", "bigint") for target in _ERASURE_TARGETS)),
    True,
)
# Key of the note that counts raw records that could not be checked because they have no usable id.
UNCHECKED_RECORDS = "records_unchecked_by_erasure"


def erase_deleted_account_pii(
    tables: Tables, requests: DataFrame, records: DataFrame
) -> Tables:
    """Publish the ledgers, wallets and feed records with the PII of deleted accounts removed.

    An id counts as deleted if it has a delete request, or if it appears in the ledger or wallets but not
    in `users`. Username and phone are set to null in its rows. Its raw records keep only the non-PII
    fields that a sync reads from their feed, with values preserved verbatim. Only the day and id-range
    partitions that still contain such PII are rewritten. Raw records are deduplicated by `seq`.
    """
    stored_df = union_all(
        [tables.read(LEDGER), tables.read(WALLETS).withColumn("feed", lit(WALLET))]
    )
    orphan_ids = (
        stored_df.select("user_id")
        .distinct()
        .join(tables.read(USERS), "user_id", "left_anti")
    )
    requested_ids = requests.filter(
        "operation = 'delete' AND user_id IS NOT NULL"
    ).select("user_id")
    deleted_ids = prepare_skew_join_lookup(
        orphan_ids.union(requested_ids).distinct().withColumn("erased", lit(True))
    )

    records_with_ids = normalize_json_records(
        spread(records, "seq").dropDuplicates(["seq"]), "user_id"
    )
    raw_df, raw_metrics = stage_with_metrics(
        _remove_pii_fields(_marked(records_with_ids, deleted_ids)),
        unchecked="count_if(user_id IS NULL)",
    )
    has_pii_expr = (
        " OR ".join(f"{name} IS NOT NULL" for name in _PII_COLUMNS) + " AS holds_any"
    )
    affected_df, pii_partitions = stage_with_metrics(
        stored_df.join(deleted_ids, "user_id").selectExpr(
            "user_id", "feed AS target", "create_time", has_pii_expr
        ),
        days=f"collect_set(IF(holds_any, {DAY_NUMBER}, NULL))",
        ranges=f"collect_set(IF(holds_any AND target = '{WALLET}', {id_range_start()}, NULL))",
    )
    count_exprs = (
        expr(f"count_if(target = '{target}') AS {target}_rows")
        for target in _ERASURE_TARGETS
    )
    receipts_df = union_all(
        [
            deleted_ids,
            affected_df,
            raw_df.filter("erased").selectExpr("user_id", "'raw' AS target"),
        ]
    )

    def read_redacted(table: Table, **partition_filters: list) -> DataFrame:
        rows = _marked(
            tables.read(with_sequence_columns(table), **partition_filters), deleted_ids
        )
        return rows.withColumns(
            {name: expr(f"IF(erased, NULL, {name})") for name in _PII_COLUMNS}
        )

    return tables.publish(
        overwrite={
            FEED_RECORDS: raw_df,
            ERASURE_RECEIPTS: receipts_df.groupBy("user_id").agg(*count_exprs),
        },
        overwrite_days={
            with_sequence_columns(LEDGER): read_redacted(
                LEDGER, days=day_numbers_to_dates(pii_partitions["days"])
            )
        },
        overwrite_ranges={
            with_sequence_columns(WALLETS): UserIdRanges(
                pii_partitions["ranges"],
                read_redacted(WALLETS, ranges=pii_partitions["ranges"]),
            )
        },
        notes={UNCHECKED_RECORDS: raw_metrics["unchecked"]},
    )


def get_rows_after_erasure(tables: Tables) -> DataFrame:
    """Return all ledger, wallet and raw rows with their `target`, `erased` flag and, for raw records, `fields` count."""
    records = with_json_object(
        spread(tables.read(FEED_RECORDS), "seq"), "record"
    ).selectExpr(
        "seq",
        "feed",
        f"{json_fields()} AS fields",
        f"coalesce(size(array_distinct(map_keys({FIELD_TEXTS}))), 0) names",
    )
    rows = union_all(
        [
            synced_rows(tables, with_users=False),
            normalize_records(records).withColumn("target", lit("raw")),
        ]
    )
    deleted_ids = prepare_skew_join_lookup(
        tables.read(ERASURE_RECEIPTS).selectExpr("user_id", "true AS erased")
    )
    return _marked(rows, deleted_ids).selectExpr(
        "target",
        "user_id",
        "create_time",
        "seq",
        *_PII_COLUMNS,
        "amount",
        "status",
        "names AS fields",
        "erased",
    )


def _marked(rows: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    return rows.join(deleted_ids, "user_id", "left").withColumn(
        "erased", col("erased").isNotNull()
    )


def _remove_pii_fields(records: DataFrame) -> DataFrame:
    """Strip PII from `erased` records. Only their text is sent to the Python UDF, which keeps values verbatim."""
    allowed_fields = {
        feed: {
            name
            for column, names in FIELD_NAMES[feed].items()
            if column not in _PII_COLUMNS
            for name in names
        }
        for feed in FEEDS
    }

    @arrow_udf("string")
    def select_allowed_fields(texts: pa.Array, feeds: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), feeds.to_pylist())
        return pa.array(
            [
                text and select_fields(text, allowed_fields[feed])
                for text, feed in pairs
            ],
            pa.string(),
        )

    text_to_redact = expr("IF(erased, make_valid_utf8(record), NULL)")
    return records.withColumn(
        "record", coalesce(select_allowed_fields(text_to_redact, "feed"), "record")
    )
