"""Fetch status and coverage reports for monitoring the feeds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tallyhouse.feeds.fields import BACKFILL_PROFILE, REPLACE_PROFILE, SyncProfile
from tallyhouse.feeds.records import IS_VALID
from tallyhouse.feeds.responses import IS_FEED_FILE, refusal, response_records, routed
from tallyhouse.functions.measures import day_of
from tallyhouse.functions.sql_text import literal
from tallyhouse.operators.ordering import previous_non_null, running
from tallyhouse.plans.parallelism import union_all
from tallyhouse.plans.staging import staged, stage_with_metrics
from tallyhouse.schema import FEEDS, TIME

# Each fetch requests only a single page of this many records from upstream.
PAGE_SIZE = 5_000

_FEED_LINES = (
    f"'{feed}: ' || coalesce('Error: ' || {feed}.error, {feed}.records || ' synced')"
    for feed in FEEDS
)
_STATUS_LINE = f"concat_ws(' | ', {', '.join(_FEED_LINES)})"
_ALL_FAILED = " AND ".join(f"{feed}.records IS NULL" for feed in FEEDS)


def get_run_status(files: DataFrame) -> DataFrame:
    """Return the regular sync's status line per run, e.g. 'deposits: 12 synced | wallet: Error: 502: ...'."""
    failed_count = " + ".join(f"IF({feed}.error IS NULL, 0, 1)" for feed in FEEDS)
    return _pivot_outcomes_by_run(routed(files.filter(IS_FEED_FILE))).selectExpr(
        "run_id",
        "last_sync",
        f"{_STATUS_LINE} AS last_status",
        f"{failed_count} AS failed_feeds",
        f"{_ALL_FAILED} AS all_failed",
    )


def get_workbook_run_status(files: DataFrame) -> DataFrame:
    """Return the backfill and replace sync status lines per run, assuming no chunk is rejected.

    Both accept only workbooks and read record keys from the same fields, so they share one record count.
    """
    profiles = (BACKFILL_PROFILE, REPLACE_PROFILE)
    rejection_columns = [f"{profile.name}_refusal" for profile in profiles]
    files = files.filter(IS_FEED_FILE).withColumns(
        dict(zip(rejection_columns, (expr(refusal(p)) for p in profiles)))
    )
    file_counts = staged(
        response_records(files, REPLACE_PROFILE)
        .groupBy("run_id", "feed", "file_id", "fetched_at", "error", *rejection_columns)
        .agg(expr(f"IF(error IS NULL, count_if({IS_VALID}), NULL) AS records"))
    )
    return union_all(
        status_lines(
            file_counts.withColumn("error", coalesce(rejection_column, "error")),
            profile,
        )
        for rejection_column, profile in zip(rejection_columns, profiles)
    )


def status_lines(outcomes: DataFrame, profile: SyncProfile) -> DataFrame:
    """Build a sync profile's status line per run from each file's `records` or `error`.

    Only the replace sync truncates `last_sync` to the day and can mark a run as failed.
    """
    is_replace_sync = profile.name == REPLACE_PROFILE.name
    return _pivot_outcomes_by_run(outcomes).selectExpr(
        "run_id",
        f"{literal(profile.name)} AS profile",
        f"CAST({day_of('last_sync') if is_replace_sync else 'last_sync'} AS {TIME}) AS last_sync",
        f"{_STATUS_LINE} AS last_status",
        f"{_ALL_FAILED if is_replace_sync else 'false'} AS run_failed",
    )


def get_run_health(files: DataFrame) -> DataFrame:
    """Return each feed's state ('ok', 'error' or 'missing') per run, flagging the latest run."""
    runs = _pivot_outcomes_by_run(routed(files.filter(IS_FEED_FILE)))
    runs, metrics = stage_with_metrics(
        runs, run="max_by(run_id, struct(last_sync, run_id))"
    )
    stack_args = ", ".join(f"'{feed}', {feed}" for feed in FEEDS)
    return runs.selectExpr(
        "*", f"stack({len(FEEDS)}, {stack_args}) AS (feed, file)"
    ).selectExpr(
        "run_id",
        "feed",
        "CASE WHEN file IS NULL THEN 'missing' WHEN file.error IS NULL THEN 'ok' ELSE 'error' END AS state",
        "file.records",
        "last_sync",
        f"run_id <=> {literal(metrics['run'])} AS is_latest",
    )


def find_outages(files: DataFrame) -> DataFrame:
    """Return each series of consecutive failed fetches per package and feed, with its recovery time.

    Consecutive failures and the successful file that ends them share the same previous successful
    file, so grouping by that file's ID collects each outage together with its recovery.
    """
    fetches = routed(files.filter(IS_FEED_FILE)).selectExpr(
        "package_id", "feed", "file_id", "fetched_at", "error IS NOT NULL AS failed"
    )
    previous_success_id = previous_non_null("IF(failed, NULL, file_id)")
    return (
        running(
            staged(fetches),
            ["package_id", "feed"],
            ["file_id"],
            last_good=previous_success_id,
        )
        .groupBy("package_id", "feed", "last_good")
        .agg(
            expr("min(file_id) AS first_file_id"),
            expr("min_by(fetched_at, file_id) AS started_at"),
            expr("count_if(failed) AS failed_files"),
            expr("max(IF(failed, NULL, fetched_at)) AS recovered_at"),
        )
        .filter("failed_files > 0")
        .select(
            "first_file_id",
            "package_id",
            "feed",
            "started_at",
            "failed_files",
            "recovered_at",
        )
    )


def compute_coverage(
    files: DataFrame, page_size: int = PAGE_SIZE, as_of: date | None = None
) -> DataFrame:
    """Report which days need a backfill, per package and feed, from its first day through `as_of`.

    A fetch succeeds if it returns a workbook or JSON; a truncated body or login page does not count.
    A day is 'complete' once a successful fetch made after it ended returns less than a full page.
    Otherwise it is 'truncated' (the last successful fetch filled the page), 'partial' (fetched only
    before it ended), 'failed' (no fetch succeeded) or 'unfetched'.

    A `page_size` column in `files` overrides the argument. `as_of` defaults to the latest query day
    across all feeds, which exposes stalled feeds.
    """
    if "page_size" not in files.columns:
        files = files.withColumn("page_size", lit(page_size))
    is_successful = "route IN ('workbook', 'json')"
    is_complete = f"{is_successful} AND {day_of('fetched_at')} > query_day AND records < page_size"
    fetched_days, metrics = stage_with_metrics(
        routed(files.filter(IS_FEED_FILE))
        .groupBy("package_id", "feed", "query_day")
        .agg(
            expr("count(*) AS fetches"),
            expr(f"max(IF({is_successful}, fetched_at, NULL)) AS last_good_fetch"),
            expr(f"max_by(records, IF({is_successful}, file_id, NULL)) AS records"),
            expr(
                f"max_by(records >= page_size, IF({is_successful}, file_id, NULL)) AS is_full"
            ),
            expr(f"bool_or({is_complete}) AS is_complete"),
        ),
        last_day="string(max(query_day))",
    )
    last_day = f"CAST({literal(as_of or metrics['last_day'])} AS date)"
    state = """CASE
        WHEN day > query_day THEN 'unfetched'
        WHEN is_complete THEN 'complete'
        WHEN records IS NULL THEN 'failed'
        WHEN is_full THEN 'truncated'
        ELSE 'partial'
    END"""
    next_query_day = (
        "lead(query_day) OVER (PARTITION BY package_id, feed ORDER BY query_day)"
    )
    return (
        fetched_days.selectExpr(
            "*", f"least({next_query_day} - 1, {last_day}) AS end_of_gap"
        )
        .filter("query_day <= end_of_gap")
        .selectExpr("*", "explode(sequence(query_day, end_of_gap)) AS day")
        .selectExpr(
            "package_id",
            "feed",
            "day",
            f"{state} AS state",
            "IF(day = query_day, fetches, 0) AS fetches",
            *(
                f"IF(day = query_day, {name}, NULL) AS {name}"
                for name in ("last_good_fetch", "records")
            ),
        )
    )


def _pivot_outcomes_by_run(outcomes: DataFrame) -> DataFrame:
    """Pivot to one row per run, with each feed's latest file outcome (or null) and `last_sync`."""
    outcome = "struct(fetched_at, records, error)"
    latest = (
        expr(f"max_by({outcome}, IF(feed = '{feed}', file_id, NULL)) AS {feed}")
        for feed in FEEDS
    )
    runs = outcomes.groupBy("run_id").agg(*latest)
    fetch_times = ", ".join(f"{feed}.fetched_at" for feed in FEEDS)
    return runs.selectExpr("*", f"greatest({fetch_times}) AS last_sync")
