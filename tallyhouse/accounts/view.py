"""Denormalized account view: one wide row per user, joined with the five satellite tables."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from tallyhouse.plans.parallelism import prepare_skew_join_lookup
from tallyhouse.schema import ACCOUNT_TABLES, SATELLITES, USERS, Table
from tallyhouse.sources.store import Tables


def account_view(
    tables: Tables,
    satellites: Iterable[Table] = SATELLITES,
    users: DataFrame | None = None,
) -> DataFrame:
    """Left-join all users, or the given `users` rows, to the satellites. Missing rows yield nulls, not defaults.

    All joins are on `user_id`, so each table is shuffled once.
    """
    return _join_account_tables(
        [tables.read(USERS) if users is None else users, *map(tables.read, satellites)]
    )


def get_account_details(tables: Tables, requested_df: DataFrame) -> DataFrame:
    """Return the detail record for each `user_id` in `requested_df`.

    Unknown ids produce no row. Each table is filtered to the requested accounts before the tables are
    joined, so a small lookup avoids shuffling any full table.
    """
    ids = prepare_skew_join_lookup(
        requested_df.select("user_id").filter("user_id IS NOT NULL").distinct()
    )
    view_df = _join_account_tables(
        tables.read(table).join(ids, "user_id", "left_semi") for table in ACCOUNT_TABLES
    )
    return view_df.drop("agent_user_id", "direct_parent")


def lookup_stored_rows(
    tables: Tables,
    ids: DataFrame,
    source_tables: Iterable[Table] = ACCOUNT_TABLES,
    ranges: Collection[int] | None = None,
) -> DataFrame:
    """Return each of the distinct `ids` with its row from each table as a struct named after the table, or null.

    Each table is filtered to the ids before the join. If `ranges` is given, only those id ranges are read.
    """
    filtered_dfs = (
        tables.read(table, ranges=ranges)
        .join(ids, "user_id", "left_semi")
        .selectExpr("user_id", f"struct(*) AS {table.name}")
        for table in source_tables
    )
    return _join_account_tables([ids, *filtered_dfs])


def _join_account_tables(parts: Iterable[DataFrame]) -> DataFrame:
    accounts, *satellites = parts
    for satellite in satellites:
        accounts = accounts.join(satellite, "user_id", "left")
    return accounts
