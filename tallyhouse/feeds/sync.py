"""Batch syncs that load fetched responses into the users, ledger and wallet tables.

Failed responses are logged without changing any data, and invalid records are skipped individually.
Each sync publishes its tables, log and status line atomically, and its table updates are idempotent.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.defaults import PACKAGE_ID
from tallyhouse.feeds.fields import (
    BACKFILL_PROFILE,
    REGULAR_PROFILE,
    REPLACE_PROFILE,
    SyncProfile,
)
from tallyhouse.feeds.records import IS_PAYMENT, IS_VALID, STAGING_COLUMNS
from tallyhouse.feeds.responses import FEED_RANK, IS_FEED_FILE, response_records
from tallyhouse.feeds.status import status_lines
from tallyhouse.feeds.upserts import (
    FILE_SEQ,
    FILE_UPSERTS,
    REPLACE_UPSERTS,
    UPSERTS,
    StagingBatch,
    balances,
    with_sequence_columns,
)
from tallyhouse.functions.json_values import json_object
from tallyhouse.functions.measures import epoch_microseconds
from tallyhouse.functions.sql_text import literal
from tallyhouse.operators.merge import Upsert
from tallyhouse.plans.parallelism import (
    broadcast_if_small,
    prepare_skew_join_lookup,
    union_all,
)
from tallyhouse.plans.staging import stage_with_metrics
from tallyhouse.schema import LEDGER, TEXT, TIME, USERS, WALLETS, Field, Table
from tallyhouse.sources.chunks import CHUNK_ROWS, Receiver, deliver_chunks
from tallyhouse.sources.store import Tables

# Sync results, one row per file (or per feed for streaming). `version` is the version the sync
# published, and `run` is its run number within the `job`.
SYNC_LOG = Table(
    "sync_log",
    ("version", "feed", "source"),
    (
        Field("version", "bigint"),
        Field("job", TEXT),
        Field("synced_at", TIME),
        Field("feed", TEXT),
        Field("source", TEXT),
        Field("synced", "bigint"),
        Field("error", TEXT),
        Field("fetched_at", TIME),
        Field("run", "int"),
    ),
    optional=True,
)

# The status line for each fetch run, written by the sync that processed its files.
STATUS_LINES = Table(
    "sync_status_lines",
    ("version", "run_id"),
    (
        Field("version", "bigint"),
        Field("run_id", "bigint"),
        Field("profile", TEXT),
        Field("last_sync", TIME),
        Field("last_status", TEXT),
        Field("run_failed", "boolean"),
    ),
    optional=True,
)

_FILE_COLUMNS = ("feed", "run_id", "file_id", "arrival", "fetched_at")


class AllFeedsFailedError(RuntimeError):
    """Raised when none of a sync's responses could be read. See the sync log for the errors."""


def sync_responses(
    tables: Tables,
    files: DataFrame,
    package_id: int = PACKAGE_ID,
    profile: SyncProfile = REGULAR_PROFILE,
    query_day: date | None = None,
) -> Tables:
    """Upsert a package's new workbook and JSON responses, optionally for a single `query_day`.

    Files already in the sync log are skipped, and nothing is published if there are no new files.
    Late files are merged in `arrival` order: they never overwrite a later file's update, but may
    supply a key's first record. The log counts all fetched records, including invalid ones.
    """
    files = _select_feed_files(
        (
            files
            if query_day is None
            else files.filter(f"query_day = {literal(query_day)}")
        ),
        package_id,
    )
    if (files := _find_unprocessed_files(tables, files, profile.name)) is None:
        return tables
    batch = _parse_batch(
        files, profile, f"CAST(struct(arrival, name, record_no) AS {FILE_SEQ})"
    )
    if not batch.size:
        return tables
    return _publish_file_sync(
        tables,
        profile,
        batch,
        FILE_UPSERTS,
        _summarize_per_file(batch.rows, "count(record_no)"),
    )


def backfill(
    tables: Tables,
    files: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
    package_id: int = PACKAGE_ID,
) -> Tables:
    """Upsert the workbook exports for a date range as if each day were synced in order.

    All days are applied in a single merge, where a later day's record takes precedence regardless
    of fetch time. The log counts valid records.
    """
    files = files.filter(
        f"query_day BETWEEN {literal(first_day)} AND {literal(last_day)}"
    )
    batch = _parse_batch(
        _select_feed_files(files, package_id),
        BACKFILL_PROFILE,
        f"struct(query_day, {FEED_RANK}, arrival, name, record_no)",
    )
    return _publish_file_sync(
        tables,
        BACKFILL_PROFILE,
        batch,
        UPSERTS,
        _summarize_per_file(batch.rows, f"count_if({IS_VALID})"),
    )


def sync_replacing(
    tables: Tables, files: DataFrame, receiver: Receiver, package_id: int = PACKAGE_ID
) -> Tables:
    """Send workbook exports to `receiver` in chunks and upsert accepted rows, overwriting all values.

    The users table is unchanged. The log counts accepted rows. Raises `AllFeedsFailedError`, after
    logging, only if there were responses and all of them failed.
    """
    batch = _parse_batch(
        _select_feed_files(files, package_id),
        REPLACE_PROFILE,
        "struct(arrival, name, record_no)",
    )
    # A file ID may be a path, so use its hash in chunk names.
    chunked = batch.rows.selectExpr(
        "*",
        "md5(string(file_id)) AS file_hash",
        f"record_no div {CHUNK_ROWS} AS chunk_no",
    )
    chunk_key = ["feed", "file_hash", "chunk_no"]
    payloads = union_all(
        rows.selectExpr(
            *chunk_key,
            "file_id",
            "record_no AS place",
            f"{json_object(columns)} AS item",
        )
        for rows, columns in (
            (chunked.filter(IS_PAYMENT), STAGING_COLUMNS),
            (balances(chunked), WALLETS.columns),
        )
    )
    receipts = deliver_chunks(payloads, chunk_key, receiver, "min(file_id) AS file_id")

    accepted_batch = replace(
        batch,
        rows=chunked.join(receipts.filter("NOT accepted"), chunk_key, "left_anti"),
    )
    accepted_counts = receipts.groupBy("file_id").agg(
        F.sum("accepted_rows").alias("accepted_rows")
    )
    outcomes = (
        batch.rows.select(*_FILE_COLUMNS, "error")
        .distinct()
        .join(accepted_counts, "file_id", "left")
    )
    file_counts = _summarize_per_file(outcomes, "coalesce(sum(accepted_rows), 0)")
    published = _publish_file_sync(
        tables, REPLACE_PROFILE, accepted_batch, REPLACE_UPSERTS, file_counts
    )
    if batch.rows.selectExpr("every(error IS NOT NULL)").first()[0]:
        raise AllFeedsFailedError(
            f"see {SYNC_LOG.name} of version {published.version} at {published.location}"
        )
    return published


def publish_sync(
    tables: Tables,
    job: str,
    batch: StagingBatch,
    rules: Iterable[Upsert],
    log_rows: DataFrame,
    status_rows: DataFrame | None = None,
) -> Tables:
    """Apply the upsert rules to the batch and publish atomically with `log_rows` and any `status_rows`."""
    version_expr = f"CAST({tables.version + 1} AS bigint) AS version"
    run_count_key = f"runs_of_{job}"
    run = tables.notes.get(run_count_key, 0) + 1
    audit_columns = (
        version_expr,
        f"{run} AS run",
        f"{literal(job)} AS job",
        f"{literal(datetime.now(UTC))} AS synced_at",
    )
    logs = {SYNC_LOG: log_rows.selectExpr(*audit_columns, "*")}
    if status_rows is not None:
        logs[STATUS_LINES] = status_rows.selectExpr(version_expr, "*")
    days, ranges = batch.applied(tables, rules)
    return tables.publish(
        overwrite_days=days,
        overwrite_ranges=ranges,
        append=logs,
        notes={run_count_key: run},
    )


def last_sync(tables: Tables) -> DataFrame:
    """Summarize the latest sync per feed: its timestamp, `synced` record count and failures."""
    log = tables.read(SYNC_LOG)
    return (
        log.filter(col("version") == log.selectExpr("max(version)").scalar())
        .groupBy("job", "synced_at", "feed")
        .agg(
            expr("coalesce(sum(synced), 0) AS synced"),
            expr("count(error) AS failed_files"),
            expr("max(error) AS example_error"),
        )
    )


def synced_rows(tables: Tables, with_users: bool = True) -> DataFrame:
    """Union the synced tables, tagging each row with its `target`. For wallets, `amount` is the balance."""
    return _union_synced_tables(tables, with_users).drop("file_last_seq")


def get_synced_rows_with_lineage(tables: Tables) -> DataFrame:
    """Return `synced_rows` with the `last_file_id` that upserted each row and that file's `sync_run`."""
    log = tables.read(SYNC_LOG).filter(f"job = {literal(REGULAR_PROFILE.name)}")
    run_lookup = prepare_skew_join_lookup(
        log.selectExpr("try_cast(source AS bigint) AS last_file_id", "run AS sync_run")
    )
    rows = _union_synced_tables(tables).selectExpr(
        "* EXCEPT (file_last_seq)", "file_last_seq.arrival AS last_file_id"
    )
    rows_with_lineage = rows.filter("last_file_id IS NOT NULL").join(
        run_lookup, "last_file_id", "left"
    )
    return union_all([rows.filter("last_file_id IS NULL"), rows_with_lineage])


def _union_synced_tables(tables: Tables, with_users: bool = True) -> DataFrame:
    table_dfs = [
        tables.read(with_sequence_columns(LEDGER)).selectExpr("feed AS target", "*"),
        tables.read(with_sequence_columns(WALLETS)).selectExpr(
            "'wallet' AS target", "balance AS amount", "*"
        ),
    ]
    if with_users:
        table_dfs.append(
            tables.read(with_sequence_columns(USERS)).selectExpr(
                "'users' AS target", "*"
            )
        )
    return union_all(table_dfs).selectExpr(
        "target", "user_id", "create_time", *LEDGER.value_columns, "file_last_seq"
    )


def _select_feed_files(files: DataFrame, package_id: int) -> DataFrame:
    """Select a package's responses and add the sort keys `arrival` and `name`, in that precedence.

    Landed files use their ID as `arrival`. Files from a raw folder are identified by path, use their
    modification time as `arrival`, and are treated as a single run.
    """
    files = files.filter(f"{IS_FEED_FILE} AND package_id = {literal(package_id)}")
    if "run_id" in files.columns:
        return files.selectExpr("*", "file_id AS arrival", "'' AS name")
    return files.selectExpr(
        "*",
        "0L AS run_id",
        f"{epoch_microseconds('fetched_at')} AS arrival",
        "file_id AS name",
    )


def _find_unprocessed_files(
    tables: Tables, files: DataFrame, job: str
) -> DataFrame | None:
    """Return the files missing from the job's sync log, or None if there are none.

    The anti join reads only metadata. The earliest unprocessed file then bounds the content scan.
    """
    if not tables.has(SYNC_LOG):
        return files
    join_keys = ["source", "fetched_at"]
    files = files.selectExpr("*", "string(file_id) AS source")
    processed = tables.read(SYNC_LOG).filter(f"job = {literal(job)}")
    unprocessed, metrics = stage_with_metrics(
        files.select(*join_keys, "arrival").join(processed, join_keys, "left_anti"),
        files="count(*)",
        since="string(min(fetched_at))",
        first="min(arrival)",
    )
    if not metrics["files"]:
        return None
    # Also filter on `arrival`: Spark can prune Parquet row groups by ID, but not by TIMESTAMP_NTZ.
    recent = files.filter(
        f"fetched_at >= TIMESTAMP_NTZ{literal(metrics['since'])} AND arrival >= {metrics['first']}"
    )
    return recent.join(
        broadcast_if_small(unprocessed, metrics["files"]), join_keys, "left_semi"
    ).drop("source")


def _parse_batch(files: DataFrame, profile: SyncProfile, seq_expr: str) -> StagingBatch:
    return StagingBatch.of(
        response_records(files, profile).selectExpr("*", f"{seq_expr} AS seq")
    )


def _summarize_per_file(rows: DataFrame, count_expr: str) -> DataFrame:
    file_counts = rows.groupBy(*_FILE_COLUMNS, "error").agg(
        expr(f"IF(error IS NULL, {count_expr}, NULL) AS synced")
    )
    return file_counts.selectExpr("*", "string(file_id) AS source")


def _publish_file_sync(
    tables: Tables,
    profile: SyncProfile,
    batch: StagingBatch,
    rules: Iterable[Upsert],
    file_counts: DataFrame,
) -> Tables:
    outcomes = file_counts.selectExpr(
        "* EXCEPT (file_id)", "struct(arrival, file_id) AS file_id", "synced AS records"
    )
    return publish_sync(
        tables, profile.name, batch, rules, file_counts, status_lines(outcomes, profile)
    )
