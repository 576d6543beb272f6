"""Run a job on the tables at a location. Jobs that change tables publish their next version there."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.accounts.edits import ANSWERS, apply_requests
from tallyhouse.accounts.erasure import UNCHECKED_RECORDS, erase_deleted_account_pii
from tallyhouse.accounts.export import export_accounts, get_workbook_folder
from tallyhouse.accounts.history import EDIT_HISTORY
from tallyhouse.accounts.replay import REPLAY_LOG, LateInput, replay
from tallyhouse.accounts.search import (
    DEFAULT_PAGE_SIZE,
    AccountFilter,
    account_page,
    page_positions,
)
from tallyhouse.accounts.view import get_account_details
from tallyhouse.catalog import get_builtin_queries
from tallyhouse.dashboard.panels import publish_dashboard
from tallyhouse.defaults import PACKAGE_ID
from tallyhouse.feeds.compaction import KEPT, REPORT, compact_log
from tallyhouse.feeds.fields import REGULAR_PROFILE
from tallyhouse.feeds.landing import land_records, scan_day
from tallyhouse.feeds.responses import envelope_fields
from tallyhouse.feeds.rollforward import roll_forward
from tallyhouse.feeds.sync import (
    STATUS_LINES,
    SYNC_LOG,
    AllFeedsFailedError,
    backfill,
    last_sync,
    sync_replacing,
    sync_responses,
)
from tallyhouse.feeds.upserts import with_sequence_columns
from tallyhouse.network.referrals import direct_invitees
from tallyhouse.operators.merge import first_per_key
from tallyhouse.reports.rankings import DEFAULT_LIMIT, IDLE_DAYS, publish_reports
from tallyhouse.roster.loading import LOADED, REJECTS, import_folder, load_rows
from tallyhouse.schema import (
    ACCOUNT_REQUESTS,
    FEED_RECORDS,
    FEEDS,
    LANDED_FILES,
    ROSTER_ROWS,
    STORED_TABLES,
    Table,
)
from tallyhouse.session import build_session
from tallyhouse.sources.chunks import FolderReceiver
from tallyhouse.sources.filesystem import qualify_path
from tallyhouse.sources.store import Tables
from tallyhouse.sources.workbooks import ingest_workbooks, read_files
from tallyhouse.streaming.account_edits import build_edit_stream
from tallyhouse.streaming.live_totals import TOTALS_STREAM
from tallyhouse.streaming.monitors import CASHOUT_STREAM, WINDOW_STREAM
from tallyhouse.streaming.runner import SYNC_INTERVAL, Stream
from tallyhouse.streaming.table_sync import SYNC_STREAM
from tallyhouse.streaming.withdrawal_history import HISTORY_STREAM

_RECORD_STREAMS = {
    s.name: s
    for s in (SYNC_STREAM, TOTALS_STREAM, WINDOW_STREAM, CASHOUT_STREAM, HISTORY_STREAM)
}

_LOG_TABLES = (
    SYNC_LOG,
    STATUS_LINES,
    ANSWERS,
    EDIT_HISTORY,
    REPLAY_LOG,
    LOADED,
    REJECTS,
)
_COMPACTABLE_TABLES = {
    table.name: with_sequence_columns(table) for table in (*STORED_TABLES, *_LOG_TABLES)
}

# Argument definitions shared by all commands. Names that start with dashes are options.
_ARGUMENTS = {
    "tables": {"help": "location of the tables"},
    "input": {"help": "folder to read"},
    "output": {"help": "folder to write"},
    "stream": {"choices": list(_RECORD_STREAMS)},
    "query": {
        "choices": list(get_builtin_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "table": {"choices": list(_COMPACTABLE_TABLES)},
    "feed": {"choices": FEEDS},
    "day": {"type": date.fromisoformat},
    "requests": {"help": "log of staff requests"},
    "user_id": {"type": int},
    "--day": {
        "type": date.fromisoformat,
        "help": "only the responses that asked for this day",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "default": datetime.max,
        "help": "default: all input",
    },
    "--accept-late": {
        "action": "store_true",
        "help": "apply late input now, even if it is out of order",
    },
    "--history": {"action": "store_true", "help": "also record every changed value"},
    "--search": {
        "help": "text in the username or phone; %% is any run of characters and _ any one"
    },
    "--city": {},
    "--user-status": {"type": int},
    "--agent-status": {"type": int},
    "--reg-channel": {},
    "--reg-source": {},
    "--min-deposit": {"type": Decimal},
    "--max-deposit": {"type": Decimal},
    "--page": {"type": int, "default": 1},
    "--page-size": {"type": int, "default": DEFAULT_PAGE_SIZE},
    "--last-day": {"type": date.fromisoformat, "help": "default: only the first day"},
    "--package": {"type": int, "default": PACKAGE_ID},
    "--raw": {
        "action": "store_true",
        "help": "the input is files under feed=/package_id=/query_day=",
    },
    "--keep-zero": {
        "action": "store_true",
        "help": "read the number 0 as a value under every name",
    },
    "--start": {"type": int, "default": 0, "help": "first row, from 0"},
    "--end": {
        "type": int,
        "default": 0,
        "help": "first row not to load; 0 loads to the end",
    },
    "--max-rows": {"type": int},
    "--as-of": {"type": datetime.fromisoformat, "required": True},
    "--idle-days": {"type": int, "default": IDLE_DAYS},
    "--limit": {"type": int, "default": DEFAULT_LIMIT},
    "--every": {
        "default": SYNC_INTERVAL,
        "help": "time between batches (default: %(default)s)",
    },
    "--once": {"action": "store_true", "help": "work off what has arrived, then stop"},
    "--max-files": {"type": int, "help": "most input files in one batch"},
    "--keep": {"type": int, "default": 100, "help": "versions that stay readable"},
    "--save": {
        "help": "new folder for the whole result as Parquet; default: show the first rows"
    },
}

Job = Callable[[SparkSession, argparse.Namespace], Tables | DataFrame | str | None]
_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _command(usage: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        name, *arguments = usage.split()
        _COMMANDS[name] = job, arguments
        return job

    return register


@_command("init tables")
def _init(spark, args):
    """Set up empty account, ledger and wallet tables."""
    return Tables.create(spark, args.tables)


@_command("import-rosters tables input --start --end")
def _import_rosters(spark, args):
    """Load a folder of roster workbooks, adding what each account table lacks."""
    return import_folder(
        Tables.open(spark, args.tables), args.input, args.start, args.end
    )


@_command("load-roster-rows tables input --start --end")
def _load_roster_rows(spark, args):
    """Load a range of rows of a large roster that is held as Parquet."""
    rows = _read_parquet(spark, ROSTER_ROWS, args.input)
    return load_rows(Tables.open(spark, args.tables), rows, args.start, args.end)


@_command("sync tables input --package --day --raw --keep-zero")
def _sync(spark, args):
    """Upsert the responses that no sync has read yet into the users, the ledger and the wallets."""
    profile = replace(REGULAR_PROFILE, keeps_zero=args.keep_zero)
    return sync_responses(
        Tables.open(spark, args.tables),
        _read_responses(spark, args),
        args.package,
        profile,
        args.day,
    )


@_command("backfill tables input day --last-day --package --raw")
def _backfill(spark, args):
    """Upsert the workbook exports of a past day or a range of days."""
    date_range = (args.day, args.last_day or args.day)
    return backfill(
        Tables.open(spark, args.tables),
        _read_responses(spark, args),
        *date_range,
        args.package,
    )


@_command("sync-replacing tables input output --package --raw")
def _sync_replacing(spark, args):
    """Deliver workbook exports to a folder in chunks, and replace whole ledger and wallet rows."""
    receiver = FolderReceiver(qualify_path(spark, args.output))
    return sync_replacing(
        Tables.open(spark, args.tables),
        _read_responses(spark, args),
        receiver,
        args.package,
    )


@_command("roll-forward tables input")
def _roll_forward(spark, args):
    """Upsert the payments of feed records, and carry them and the balances into the accounts' lifetime figures."""
    return roll_forward(
        Tables.open(spark, args.tables), _read_parquet(spark, FEED_RECORDS, args.input)
    )


@_command("compact-log input output --save")
def _compact_log(spark, args):
    """Publish the feed records that a sync needs, print their new landing folder, and show how many they are."""
    results = compact_log(_read_parquet(spark, FEED_RECORDS, args.input), args.output)
    print(*results.folders[KEPT].whole)
    return results.result(REPORT)


@_command("erase tables input requests")
def _erase(spark, args):
    """Publish the ledgers, wallets and feed records without the names and phones of deleted accounts."""
    inputs = _read_parquet(spark, ACCOUNT_REQUESTS, args.requests), _read_parquet(
        spark, FEED_RECORDS, args.input
    )
    redacted_tables = erase_deleted_account_pii(
        Tables.open(spark, args.tables), *inputs
    )
    print(
        f"{redacted_tables.notes[UNCHECKED_RECORDS]} records have no usable id and went unchecked"
    )
    return redacted_tables


@_command("status tables --save")
def _status(spark, args):
    """Show how the latest sync went for each feed."""
    return last_sync(Tables.open(spark, args.tables))


@_command("status-lines tables --save")
def _status_lines(spark, args):
    """Show the last status line that each kind of batch sync saved."""
    return first_per_key(
        Tables.open(spark, args.tables).read(STATUS_LINES),
        ["profile"],
        "version DESC",
        "run_id DESC",
    )


@_command("apply-requests tables input --history")
def _apply_requests(spark, args):
    """Answer a log of staff requests to create, update and delete accounts."""
    return apply_requests(
        Tables.open(spark, args.tables),
        _read_parquet(spark, ACCOUNT_REQUESTS, args.input),
        args.history,
    )


@_command("replay tables input requests --until --package --accept-late")
def _replay(spark, args):
    """Apply landed rosters and responses and staff requests together, in the order in which they happened."""
    inputs = _read_parquet(spark, LANDED_FILES, args.input), _read_parquet(
        spark, ACCOUNT_REQUESTS, args.requests
    )
    return replay(
        Tables.open(spark, args.tables),
        *inputs,
        args.until,
        args.package,
        args.accept_late,
    )


@_command(
    """search tables --search --city --user-status --agent-status --reg-channel --reg-source
    --min-deposit --max-deposit --page --page-size --save"""
)
def _search(spark, args):
    """List one page of the accounts that match a term and filters, newest first."""
    account_filter = AccountFilter(
        **{field.name: getattr(args, field.name) for field in fields(AccountFilter)}
    )
    return account_page(
        Tables.open(spark, args.tables), account_filter, args.page, args.page_size
    )


@_command("show tables user_id --save")
def _show(spark, args):
    """Show the full record of one account."""
    return get_account_details(
        Tables.open(spark, args.tables), spark.sql(f"SELECT {args.user_id}L AS user_id")
    )


@_command("referrals tables user_id --save")
def _referrals(spark, args):
    """List the accounts that one account invited, newest first."""
    return direct_invitees(Tables.open(spark, args.tables), args.user_id).orderBy(
        "position"
    )


@_command("export tables output")
def _export(spark, args):
    """Export all accounts to workbooks, and print the folder that holds them."""
    return get_workbook_folder(
        export_accounts(Tables.open(spark, args.tables), args.output)
    )


@_command("dashboard tables output")
def _dashboard(spark, args):
    """Publish the eleven dashboard panels."""
    return publish_dashboard(Tables.open(spark, args.tables), args.output)


@_command("reports tables output --as-of --idle-days --limit")
def _reports(spark, args):
    """Publish the nine reports."""
    tables = Tables.open(spark, args.tables)
    return publish_reports(tables, args.output, args.as_of, args.idle_days, args.limit)


@_command("stream-records stream tables input --every --once --max-files")
def _stream_records(spark, args):
    """Follow a folder of feed records, to sync the tables or to keep a monitor current."""
    _run_stream(spark, args, _RECORD_STREAMS[args.stream])


@_command("stream-requests tables input output --every --once --max-files")
def _stream_requests(spark, args):
    """Follow a folder of staff requests, and rebuild the export after each batch of changes."""
    _run_stream(spark, args, build_edit_stream(args.output))


@_command("land input output")
def _land(spark, args):
    """Add feed records to a landing folder, by feed, package and day."""
    land_records(_read_parquet(spark, FEED_RECORDS, args.input), args.output)


@_command("scan-day input feed day --package --max-rows --save")
def _scan_day(spark, args):
    """Fetch one feed's records of one day from a landing folder."""
    return scan_day(spark, args.input, args.feed, args.day, args.package, args.max_rows)


@_command("read-workbooks input output")
def _read_workbooks(spark, args):
    """Publish the typed cells of a folder of XLSX files, and a list of those that are unreadable."""
    cells_df, unreadable_df = ingest_workbooks(read_files(spark, args.input, "*.xlsx"))
    return Tables.open(spark, args.output).publish(
        {"cells": cells_df, "unreadable_files": unreadable_df}
    )


@_command("read-json input --save")
def _read_json(spark, args):
    """List the fields of the records in a folder of JSON responses."""
    return envelope_fields(read_files(spark, args.input))


@_command("query query tables --save")
def _query(spark, args):
    """Run a ready-made query. It leaves the tables as they are."""
    return get_builtin_queries()[args.query](spark, args.tables)


@_command("compact tables table")
def _compact(spark, args):
    """Rewrite a table in few files; the ledger in a folder per day, and the others per range of ids."""
    return Tables.open(spark, args.tables).compact(_COMPACTABLE_TABLES[args.table])


@_command("superseded tables --keep")
def _superseded(spark, args):
    """Print the folders that only old versions use. Nothing is deleted."""
    return "\n".join(Tables.open(spark, args.tables).superseded_folders(args.keep))


def _read_parquet(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(path)


def _read_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_files(spark, args.input)
        if args.raw
        else _read_parquet(spark, LANDED_FILES, args.input)
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace, stream: Stream) -> None:
    tables = Tables.open(spark, args.tables)
    trigger_interval = None if args.once else args.every
    replace(stream, max_files_per_batch=args.max_files).start(
        tables, args.input, trigger_interval
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "page" in args:
        try:
            page_positions(args.page, args.page_size)
        except ValueError as exc:
            parser.error(str(exc))
    try:
        result = args.job(build_session(), args)
    except AllFeedsFailedError as exc:
        print(f"every feed failed: {exc}", file=sys.stderr)
        return 1
    except LateInput as exc:
        print(f"{exc}; --accept-late applies it out of order", file=sys.stderr)
        return 1
    if isinstance(result, Tables):
        print(f"{result.location} is at version {result.version}")
    elif isinstance(result, DataFrame) and args.save:
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(
            getattr(args, "page_size", DEFAULT_PAGE_SIZE),
            truncate=120,
            vertical=args.job is _show,
        )
    elif result:
        print(result)
    return 0
