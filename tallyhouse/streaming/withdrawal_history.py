"""Streaming job that maintains an SCD Type 2 history of withdrawal statuses, which the ledger overwrites.

A late-arriving record can split an existing version, so every observation is retained and each
batch rebuilds the history for the affected days.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.ordering import (
    previous_non_null,
    running_with_known_count,
    running_sum,
)
from tallyhouse.payments.entries import FINAL_STATUSES
from tallyhouse.plans.staging import stage_with_metrics
from tallyhouse.schema import TEXT, TIME, USER_ID, WITHDRAWALS, Field, Table
from tallyhouse.sources.store import Tables
from tallyhouse.streaming.monitors import build_payment_batch
from tallyhouse.streaming.runner import Stream

_KEY_FIELDS = (USER_ID, Field("create_time", TIME))
_KEY_COLUMNS = [field.name for field in _KEY_FIELDS]

WITHDRAWAL_HISTORY = Table(
    "withdrawal_history",
    (*_KEY_COLUMNS, "version"),
    (
        *_KEY_FIELDS,
        Field("version", "int"),
        Field("status", TEXT),
        Field("from_seq", "bigint"),
        Field("valid_from", TIME),
        Field("valid_to", TIME),
        Field("records", "bigint"),
        Field("reopened", "boolean"),
    ),
    optional=True,
)

_OBSERVATIONS = Table(
    "withdrawal_sightings",
    ("seq",),
    (
        *_KEY_FIELDS,
        Field("seq", "bigint"),
        Field("fetched_at", TIME),
        Field("status", TEXT),
    ),
    optional=True,
)


def update_history(tables: Tables, records: DataFrame) -> Tables:
    """Rebuild the withdrawal history for the days affected by the records."""
    batch = build_payment_batch(records, [WITHDRAWALS], "status")
    # A null status is usually a 0 that was dropped by the feed.
    incoming = batch.rows.fillna({"status": "0"}).select(*_OBSERVATIONS.columns)
    observations = incoming.unionByName(
        tables.read(_OBSERVATIONS, batch.days)
    ).distinct()
    observations, metrics = stage_with_metrics(observations, rows="count(*)")
    history = _build_status_versions(observations, metrics["rows"])
    return tables.publish(
        overwrite_days={_OBSERVATIONS: observations, WITHDRAWAL_HISTORY: history}
    )


def _build_status_versions(observations: DataFrame, row_count: int) -> DataFrame:
    """Collapse a withdrawal's consecutive observations with the same status into one version row."""
    status_changed = "status IS DISTINCT FROM before"
    df = running_with_known_count(
        observations,
        row_count,
        _KEY_COLUMNS,
        ["seq"],
        before=previous_non_null("status"),
    )
    df = running_with_known_count(
        df,
        row_count,
        _KEY_COLUMNS,
        ["seq"],
        opened=running_sum(f"IF({status_changed}, 1, 0)"),
    )
    # The observation that opens a version also closes the previous one, so emit a row for each.
    explode_expr = f"explode(IF(opened > 1 AND {status_changed}, array(true, false), array(true))) AS is_own"
    version_seq = "IF(is_own, seq, NULL)"
    return (
        df.selectExpr("*", explode_expr)
        .groupBy(
            *_KEY_COLUMNS,
            expr("CAST(IF(is_own, opened, opened - 1) AS int) AS version"),
            expr("IF(is_own, status, before) AS status"),
        )
        .agg(
            expr(f"min({version_seq}) AS from_seq"),
            expr(f"min_by(fetched_at, {version_seq}) AS valid_from"),
            expr("max(IF(is_own, NULL, fetched_at)) AS valid_to"),
            expr("count_if(is_own) AS records"),
            expr(
                f"min_by(coalesce(before IN {FINAL_STATUSES}, false), {version_seq}) AS reopened"
            ),
        )
    )


HISTORY_STREAM = Stream("history", update_history)
