"""Audit trail of account values changed by staff requests."""

from pyspark.sql import DataFrame

from tallyhouse.accounts.validation import EDITABLE_FIELDS
from tallyhouse.accounts.view import lookup_stored_rows
from tallyhouse.functions.measures import as_text
from tallyhouse.functions.sql_text import literals
from tallyhouse.operators.ordering import (
    previous_non_null,
    running_with_known_count,
    running_max,
)
from tallyhouse.plans.parallelism import broadcast_if_small
from tallyhouse.plans.staging import staged
from tallyhouse.schema import ACCOUNT_TABLES, TEXT, TIME, USER_ID, Field, Table
from tallyhouse.sources.store import Tables

# One row per request and changed field. An update replaces every field, so `by_omission`
# flags values that were cleared only because the request body omitted them.
EDIT_HISTORY = Table(
    "account_edit_history",
    ("request_id", "field"),
    (
        Field("request_id", "bigint"),
        Field("field", TEXT),
        USER_ID,
        Field("operation", TEXT),
        Field("changed_at", TIME),
        Field("old_value", TEXT),
        Field("new_value", TEXT),
        Field("by_omission", "boolean"),
    ),
    optional=True,
)

_AUDITED_FIELDS = [
    (table, field)
    for field in EDITABLE_FIELDS
    for table in ACCOUNT_TABLES
    if field.name in table.columns
]


def build_edit_history(
    tables: Tables, accepted_df: DataFrame, num_accepted: int
) -> DataFrame:
    """Build the `EDIT_HISTORY` rows for `num_accepted` accepted requests not yet applied to `tables`.

    The state after a request depends only on its body and on which satellite rows the account has, so
    each request is compared with the account's previous request, or with the stored values if there is none.
    Creates and updates provide their `given_texts` in `sent`; updates also list their body's field names in `named`.
    """
    null_array = f"array_repeat(string(NULL), {len(_AUDITED_FIELDS)})"
    edits_df = accepted_df.selectExpr(
        "request_id",
        "account_id AS user_id",
        "operation",
        "received_at AS changed_at",
        "named",
        f"IF(operation = 'delete', {null_array}, sent) AS sent",
    )
    edits_df = running_with_known_count(
        edits_df,
        num_accepted,
        ["user_id"],
        ["request_id"],
        before=previous_non_null("sent"),
        is_whole=running_max("operation = 'create'"),
    )
    stored_df = lookup_stored_rows(
        tables,
        broadcast_if_small(
            accepted_df.selectExpr("account_id AS user_id").distinct(), num_accepted
        ),
    )
    stored_df = stored_df.selectExpr(
        "user_id",
        f"array({', '.join(as_text(f'{table.name}.{field.name}', field.type) for table, field in _AUDITED_FIELDS)}) AS stored",
        f"array({', '.join(f'{table.name} IS NOT NULL' for table, _ in _AUDITED_FIELDS)}) AS has_row",
    )
    field_names = f"array{literals(field.name for _, field in _AUDITED_FIELDS)}"
    return (
        edits_df.join(staged(stored_df), "user_id")
        .selectExpr(
            "*",
            f"IF(operation = 'create', {null_array}, coalesce(before, stored)) AS old",
        )
        .selectExpr("*", "posexplode(sent) AS (field_no, new_value)")
        .selectExpr(
            "*", f"{field_names}[field_no] AS field", "old[field_no] AS old_value"
        )
        # A create inserts a row into every account table. Until then, a field whose row is missing stays null.
        .filter(
            "(is_whole OR has_row[field_no]) AND old_value IS DISTINCT FROM new_value"
        )
        .selectExpr(
            "*",
            "operation = 'update' AND NOT array_contains(named, field) AS by_omission",
        )
    )
